WITH counts AS (SELECT category_name, nationality, count(*) AS n FROM booked_stays GROUP BY ALL)
SELECT category_name, nationality
FROM counts own
ANTI JOIN counts rival ON rival.category_name = own.category_name AND rival.n > own.n

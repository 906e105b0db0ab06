WITH counts AS (
    SELECT full_date, category_name, count(*) AS n
    FROM booked_stays JOIN calendar ON full_date BETWEEN checkin_date AND checkout_date
    GROUP BY ALL
)
SELECT full_date, category_name, coalesce(n, 0) AS occupied,
    avg(occupied) OVER (PARTITION BY category_name ORDER BY full_date ROWS 6 PRECEDING) AS mean_7_days
FROM (
    SELECT category_name, unnest((SELECT list(full_date) FROM calendar)) AS full_date
    FROM (SELECT DISTINCT category_name FROM booked_stays)
)
LEFT JOIN counts USING (full_date, category_name)

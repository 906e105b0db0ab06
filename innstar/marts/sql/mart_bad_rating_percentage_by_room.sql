SELECT category_name, avg((rating < 3)::INT) AS bad_rating_percentage
FROM booked_stays
GROUP BY ALL
HAVING min(rating) < 3

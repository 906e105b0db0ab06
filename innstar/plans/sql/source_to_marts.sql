SELECT
    (SELECT sum(amount)::DECIMAL(22, 2) FROM loaded_revenue) AS total_revenue,
    (SELECT count(*) FROM valid_stays) AS total_stays,
    (SELECT avg(rating) FROM valid_stays) AS average_rating,
    (SELECT count(DISTINCT guest_id) FROM loaded_bookings) AS active_guests_count,
    CAST((200000 * came + n) // (2 * n) * 0.001 AS DECIMAL(6, 3)) AS stay_rate_percentage
FROM (
    SELECT count(*) FILTER (status = 'checked_in') AS came, nullif(count(*), 0) AS n
    FROM delivered_states
)

WITH sums AS (
    SELECT is_weekend, count(*) AS booked_days, count(DISTINCT full_date) AS days,
        CAST((200 * booked_days + days) // (2 * days) * 0.01 AS DECIMAL(20, 2)) AS mean
    FROM loaded_bookings JOIN calendar ON full_date BETWEEN checkin_date AND checkout_date
    GROUP BY is_weekend
)
SELECT max(mean) FILTER (is_weekend) AS avg_weekend,
    max(mean) FILTER (NOT is_weekend) AS avg_not_weekend
FROM sums

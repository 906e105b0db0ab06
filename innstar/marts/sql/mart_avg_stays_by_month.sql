WITH sums AS (
    SELECT month_name, count(*) AS stay_days, count(DISTINCT full_date) AS days
    FROM booked_stays JOIN calendar ON full_date BETWEEN checkin_date AND checkout_date
    GROUP BY ALL
)
SELECT month_name,
    CAST((200 * stay_days + days) // (2 * days) * 0.01 AS DECIMAL(20, 2)) AS avg_stays
FROM sums

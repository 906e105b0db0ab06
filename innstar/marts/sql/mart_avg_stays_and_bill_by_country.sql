WITH sums AS (
    SELECT country_of_residence, count(*) AS n, (1000 * sum(total_paid))::HUGEINT AS mills,
        sum(expected_length_of_stay::BIGINT + days_extend - days_late) AS days
    FROM booked_stays JOIN delivered_states USING (booking_id)
    GROUP BY ALL
)
SELECT country_of_residence,
    CAST(sign(days) * ((200 * abs(days) + n) // (2 * n)) * 0.01 AS DECIMAL(12, 2)) AS avg_stay,
    CAST((2 * mills + n) // (2 * n) * 0.001 AS DECIMAL(13, 3)) AS avg_bill
FROM sums

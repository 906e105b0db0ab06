WITH present AS (
    SELECT guest_id, arg_max(country_of_residence, last_update) AS country_now
    FROM guest_rows
    WHERE alive
    GROUP BY ALL
)
SELECT country_of_residence AS country_then, country_now,
    count(*) AS stays, sum(total_paid)::DECIMAL(22, 2) AS paid
FROM booked_stays JOIN present USING (guest_id)
GROUP BY ALL

SELECT *, rank() OVER (PARTITION BY country_of_residence ORDER BY paid DESC)::INT AS place
FROM (
    SELECT country_of_residence, guest_id, count(*) AS stays, sum(total_paid)::DECIMAL(22, 2) AS paid
    FROM booked_stays
    GROUP BY ALL
)
QUALIFY place <= 10

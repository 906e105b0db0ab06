WITH guests AS (
    SELECT guest_id, count(DISTINCT stay_number) AS stays
    FROM (SELECT booking_id, row_number() OVER () AS stay_number FROM valid_stays)
    JOIN loaded_bookings USING (booking_id)
    GROUP BY ALL
)
SELECT CAST((20000 * back + n) // (2 * n) * 0.01 AS DECIMAL(5, 2)) AS repeat_booking_percentage
FROM (SELECT count(*) FILTER (stays > 1) AS back, nullif(count(*), 0) AS n FROM guests)

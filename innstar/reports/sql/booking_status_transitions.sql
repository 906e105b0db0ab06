WITH states AS (
    SELECT * FROM valid_states s
    QUALIFY row_number() OVER (
        PARTITION BY booking_id, last_update ORDER BY load_dttm DESC, s DESC) = 1
), spells AS (
    -- Within a spell, the two row numbers rise together.
    SELECT booking_id, status, min(last_update) AS began
    FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY last_update)
            - row_number() OVER (PARTITION BY booking_id, status ORDER BY last_update) AS spell
        FROM states
    )
    GROUP BY booking_id, status, spell
), moves AS (
    SELECT booking_id, status AS from_status, lead(status) OVER later AS to_status,
        epoch_us(lead(began) OVER later) - epoch_us(began) AS micros
    FROM spells
    WINDOW later AS (PARTITION BY booking_id ORDER BY began)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT booking_id) AS bookings,
    avg(micros) / 3.6e9 AS mean_hours
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL

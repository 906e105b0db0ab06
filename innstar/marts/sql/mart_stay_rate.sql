SELECT CAST((200000 * came + n) // (2 * n) * 0.001 AS DECIMAL(6, 3)) AS stay_rate_percentage
FROM (
    SELECT count(*) FILTER (status = 'checked_in') AS came, nullif(count(*), 0) AS n
    FROM delivered_states
)

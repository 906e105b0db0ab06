WITH changes AS (
    SELECT user_id, event_type, ts AS valid_from
    FROM (SELECT event_id, ts, user_id, event_type, value FROM events)
    WHERE COLUMNS(*) IS NOT NULL AND value >= 0 AND NOT isnan(value)
    QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY event_id DESC, event_type DESC) = 1
), starts AS (
    SELECT * FROM changes
    QUALIFY event_type IS DISTINCT FROM lag(event_type) OVER (PARTITION BY user_id ORDER BY valid_from)
)
SELECT user_id, event_type,
    valid_from,
    strftime(coalesce(ends_at, '9999-12-31 23:59:59'), '%Y-%m-%d %H:%M:%S.%f') AS valid_to,
    ends_at IS NULL AS is_active
FROM (
    SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS ends_at FROM starts
)

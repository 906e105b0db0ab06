WITH bounds AS (
    SELECT *, last_update AS valid_from FROM guest_rows
    QUALIFY (is_active_in_source, state) IS DISTINCT FROM
        lag((is_active_in_source, state)) OVER (PARTITION BY guest_id ORDER BY last_update)
)
SELECT guest_id, first_name, last_name, gender, date_of_birth, nationality, country_of_residence,
    valid_from,
    strftime(coalesce(ends_at, '9999-12-31 23:59:59'), '%Y-%m-%d %H:%M:%S.%f') AS valid_to,
    ends_at IS NULL AS is_active
FROM (
    SELECT *, lead(valid_from) OVER (PARTITION BY guest_id ORDER BY valid_from) AS ends_at FROM bounds
)
WHERE is_active_in_source

WITH batches AS (
    SELECT *, load_dttm > '2025-07-01' AS is_second,
        (first_name, last_name, gender, date_of_birth, nationality, country_of_residence) AS state
    FROM valid_guests g
    QUALIFY row_number() OVER (
        PARTITION BY is_second, guest_id, last_update ORDER BY load_dttm DESC, g DESC) = 1
), first_rows AS (
    SELECT *, is_active_in_source AND (
        max(last_update) FILTER (NOT is_active_in_source) OVER so_far
        > min(last_update) FILTER (is_active_in_source) OVER so_far) IS NOT TRUE AS alive
    FROM batches
    WHERE NOT is_second
    WINDOW so_far AS (PARTITION BY guest_id ORDER BY last_update)
), stored AS (
    -- The rows of the first batch that opened or closed a version.
    SELECT * EXCLUDE (alive) FROM first_rows
    QUALIFY if(alive, state, NULL) IS DISTINCT FROM
        lag(if(alive, state, NULL)) OVER (PARTITION BY guest_id ORDER BY last_update)
), applied AS (
    SELECT * FROM stored
    UNION ALL
    SELECT b.* FROM batches b
    ANTI JOIN stored s ON s.guest_id = b.guest_id AND s.last_update >= b.last_update
    WHERE b.is_second
), all_rows AS (
    SELECT *, is_active_in_source AND (
        max(last_update) FILTER (NOT is_active_in_source) OVER so_far
        > min(last_update) FILTER (is_active_in_source) OVER so_far) IS NOT TRUE AS alive
    FROM applied
    WINDOW so_far AS (PARTITION BY guest_id ORDER BY last_update)
), versions AS (
    SELECT *, last_update AS valid_from,
        lead(last_update) OVER later AS ends_at, lead(is_second) OVER later AS ended_by_second
    FROM (
        SELECT * FROM all_rows
        QUALIFY (alive, state) IS DISTINCT FROM
            lag((alive, state)) OVER (PARTITION BY guest_id ORDER BY last_update)
    )
    WINDOW later AS (PARTITION BY guest_id ORDER BY last_update)
    QUALIFY alive
)
SELECT guest_id, first_name, last_name, gender, date_of_birth, nationality, country_of_residence,
    valid_from,
    strftime(coalesce(ends_at, '9999-12-31 23:59:59'), '%Y-%m-%d %H:%M:%S.%f') AS valid_to,
    ends_at IS NULL AS is_active,
    CASE WHEN is_second THEN 'added' WHEN ended_by_second THEN 'closed' ELSE 'kept' END
        AS merge_action
FROM versions

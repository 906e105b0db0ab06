WITH runs(run_number, since, cutoff) AS (
    VALUES (1, TIMESTAMP '-infinity', TIMESTAMP '2025-01-01'),
           (2, TIMESTAMP '2025-01-01', TIMESTAMP '2025-07-01'),
           (3, TIMESTAMP '2025-07-01', TIMESTAMP 'infinity')
), loads AS (
    SELECT *, unnest(
        ['guests_dim', 'room_category_dim', 'room_maintenance_type_dim', 'booking_dim',
        'booking_fact', 'stay_fact', 'revenue_fact', 'maintenance_expense_fact']) AS table_name
    FROM runs
), all_rows AS (
    SELECT 'guests_dim' AS table_name, last_update AS changed, load_dttm
    FROM guests_dim
    UNION ALL BY NAME
    SELECT 'room_category_dim' AS table_name, last_update AS changed, load_dttm
    FROM room_category_dim
    UNION ALL BY NAME
    SELECT 'room_maintenance_type_dim' AS table_name, last_update AS changed, load_dttm
    FROM room_maintenance_type_dim
    UNION ALL BY NAME
    SELECT 'booking_dim' AS table_name, last_update AS changed, load_dttm
    FROM booking_dim
    UNION ALL BY NAME
    SELECT 'booking_fact' AS table_name, created_at AS changed, load_dttm, guest_id, room_category_id
    FROM booking_fact
    UNION ALL BY NAME
    SELECT 'stay_fact' AS table_name, created_at AS changed, load_dttm
    FROM stay_fact
    UNION ALL BY NAME
    SELECT 'revenue_fact' AS table_name, created_at AS changed, load_dttm, room_category_id
    FROM revenue_fact
    UNION ALL BY NAME
    SELECT 'maintenance_expense_fact' AS table_name, created_at AS changed, load_dttm,
        room_category_id, maintenance_type_id
    FROM maintenance_expense_fact
), valid_rows AS (
    SELECT 'guests_dim' AS table_name, last_update AS changed, load_dttm
    FROM valid_guests
    UNION ALL BY NAME
    SELECT 'room_category_dim' AS table_name, last_update AS changed, load_dttm
    FROM valid_rooms
    UNION ALL BY NAME
    SELECT 'room_maintenance_type_dim' AS table_name, last_update AS changed, load_dttm
    FROM valid_types
    UNION ALL BY NAME
    SELECT 'booking_dim' AS table_name, last_update AS changed, load_dttm
    FROM valid_states
    UNION ALL BY NAME
    SELECT 'booking_fact' AS table_name, created_at AS changed, load_dttm, guest_id, room_category_id
    FROM valid_bookings
    UNION ALL BY NAME
    SELECT 'stay_fact' AS table_name, created_at AS changed, load_dttm
    FROM valid_stays
    UNION ALL BY NAME
    SELECT 'revenue_fact' AS table_name, created_at AS changed, load_dttm, room_category_id
    FROM valid_revenue
    UNION ALL BY NAME
    SELECT 'maintenance_expense_fact' AS table_name, created_at AS changed, load_dttm,
        room_category_id, maintenance_type_id
    FROM valid_expenses
), extracted AS (
    SELECT run_number, l.table_name, tally,
        (l.table_name <> 'booking_fact' OR EXISTS (
            FROM guests_dim p WHERE p.guest_id = f.guest_id AND p.load_dttm <= cutoff))
        AND (l.table_name NOT LIKE '%fact' OR l.table_name = 'stay_fact' OR EXISTS (
            FROM room_category_dim p
            WHERE p.room_category_id = f.room_category_id AND p.load_dttm <= cutoff))
        AND (l.table_name <> 'maintenance_expense_fact' OR EXISTS (
            FROM room_maintenance_type_dim p
            WHERE p.maintenance_type_id = f.maintenance_type_id AND p.load_dttm <= cutoff))
        AS has_parents
    FROM loads l
    LEFT JOIN (
        SELECT *, 'all' AS tally FROM all_rows UNION ALL SELECT *, 'valid' FROM valid_rows
    ) f ON f.table_name = l.table_name AND load_dttm <= cutoff AND changed > since AND changed <= cutoff
), counts AS (
    SELECT run_number, table_name,
        count(*) FILTER (tally = 'all' AND NOT has_parents) AS orphan_rows,
        count(*) FILTER (tally = 'valid' AND has_parents) AS staged_rows,
        count(*) FILTER (tally = 'all' AND has_parents) AS records_processed
    FROM extracted
    GROUP BY ALL
)
SELECT run_number, table_name, orphan_rows, records_processed - staged_rows AS rejected_rows,
    staged_rows, records_processed
FROM counts

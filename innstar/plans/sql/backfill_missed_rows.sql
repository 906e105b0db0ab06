WITH guests AS (SELECT guest_id, min(load_dttm) AS since FROM guests_dim GROUP BY ALL),
rooms AS (SELECT room_category_id, min(load_dttm) AS since FROM room_category_dim GROUP BY ALL),
types AS (
    SELECT maintenance_type_id, min(load_dttm) AS since FROM room_maintenance_type_dim GROUP BY ALL
),
-- Each source row with the first delivery of each of its parents; null for an unknown one.
source_rows(table_name, changed, load_dttm, is_valid, parents) AS (
    SELECT 'guests_dim', last_update, load_dttm, EXISTS (FROM valid_guests v WHERE v = f),
        []::TIMESTAMP[]
    FROM guests_dim f
    UNION ALL
    SELECT 'room_category_dim', last_update, load_dttm, EXISTS (FROM valid_rooms v WHERE v = f), []
    FROM room_category_dim f
    UNION ALL
    SELECT 'room_maintenance_type_dim', last_update, load_dttm,
        EXISTS (FROM valid_types v WHERE v = f), []
    FROM room_maintenance_type_dim f
    UNION ALL
    SELECT 'booking_dim', last_update, load_dttm, EXISTS (FROM valid_states v WHERE v = f), []
    FROM booking_dim f
    UNION ALL
    SELECT 'booking_fact', created_at, load_dttm, EXISTS (FROM valid_bookings v WHERE v = f),
        [guests.since, rooms.since]
    FROM booking_fact f LEFT JOIN guests USING (guest_id) LEFT JOIN rooms USING (room_category_id)
    UNION ALL
    SELECT 'stay_fact', created_at, load_dttm, EXISTS (FROM valid_stays v WHERE v = f), []
    FROM stay_fact f
    UNION ALL
    SELECT 'revenue_fact', created_at, load_dttm, EXISTS (FROM valid_revenue v WHERE v = f),
        [rooms.since]
    FROM revenue_fact f LEFT JOIN rooms USING (room_category_id)
    UNION ALL
    SELECT 'maintenance_expense_fact', created_at, load_dttm,
        EXISTS (FROM valid_expenses v WHERE v = f), [rooms.since, types.since]
    FROM maintenance_expense_fact f
    LEFT JOIN rooms USING (room_category_id) LEFT JOIN types USING (maintenance_type_id)
), judged AS (
    SELECT table_name,
        CASE WHEN changed <= TIMESTAMP '2025-01-01' THEN TIMESTAMP '2025-01-01'
             WHEN changed <= TIMESTAMP '2025-07-01' THEN TIMESTAMP '2025-07-01'
             ELSE TIMESTAMP 'infinity' END AS cutoff,
        changed IS NULL OR load_dttm > cutoff AS missed,
        list_max(parents) > cutoff AS was_orphan,
        is_valid AND list_count(parents) = len(parents) AS passes
    FROM source_rows
)
SELECT table_name,
    count(*) FILTER (missed) AS missed_rows,
    count(*) FILTER (missed AND passes) AS recovered_rows,
    count(*) FILTER (NOT missed AND was_orphan AND passes) AS released_rows,
    count(*) FILTER (passes) AS staged_rows,
    count(*) FILTER (NOT passes) AS quarantined_rows
FROM unnest(['guests_dim', 'room_category_dim', 'room_maintenance_type_dim', 'booking_dim',
    'booking_fact', 'stay_fact', 'revenue_fact', 'maintenance_expense_fact']) listed(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name

WITH marks AS (
    SELECT table_name, (
        SELECT max(start_time) FROM load_logs l
        WHERE l.table_name = t.table_name AND layer = 'dwh' AND status = 'success') AS watermark
    FROM unnest(
        ['guests_dim', 'room_category_dim', 'room_maintenance_type_dim', 'booking_dim',
        'booking_fact', 'stay_fact', 'revenue_fact', 'maintenance_expense_fact']) t(table_name)
), delivered(table_name, business_key, load_dttm) AS (
    SELECT 'guests_dim', guest_id, load_dttm FROM valid_guests
    UNION ALL
    SELECT 'room_category_dim', room_category_id, load_dttm FROM valid_rooms
    UNION ALL
    SELECT 'room_maintenance_type_dim', maintenance_type_id, load_dttm FROM valid_types
    UNION ALL
    SELECT 'booking_dim', booking_id, load_dttm FROM valid_states
    UNION ALL
    SELECT 'booking_fact', NULL, load_dttm FROM valid_bookings
    UNION ALL
    SELECT 'stay_fact', NULL, load_dttm FROM valid_stays
    UNION ALL
    SELECT 'revenue_fact', NULL, load_dttm FROM valid_revenue
    UNION ALL
    SELECT 'maintenance_expense_fact', NULL, load_dttm FROM valid_expenses
), pending AS (
    SELECT m.*, load_dttm,
        count(load_dttm) OVER (PARTITION BY m.table_name, business_key) AS versions
    FROM marks m
    LEFT JOIN delivered d
        ON d.table_name = m.table_name AND load_dttm > coalesce(watermark, '-infinity')
)
SELECT table_name, watermark,
    count(load_dttm) AS pending_rows,
    min(load_dttm) AS oldest_load_dttm,
    if(table_name LIKE '%dim', max(versions), NULL) AS max_versions
FROM pending
GROUP BY table_name, watermark

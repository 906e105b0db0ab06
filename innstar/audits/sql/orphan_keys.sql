SELECT table_name, column_name, key_value,
    count(*) AS fact_rows, min(load_dttm) AS first_load_dttm, max(load_dttm) AS last_load_dttm
FROM (
    SELECT 'booking_fact', 'guest_id', guest_id, load_dttm
    FROM booking_fact ANTI JOIN guests_dim USING (guest_id)
    UNION ALL
    SELECT 'booking_fact', 'room_category_id', room_category_id, load_dttm
    FROM booking_fact ANTI JOIN room_category_dim USING (room_category_id)
    UNION ALL
    SELECT 'revenue_fact', 'room_category_id', room_category_id, load_dttm
    FROM revenue_fact ANTI JOIN room_category_dim USING (room_category_id)
    UNION ALL
    SELECT 'maintenance_expense_fact', 'room_category_id', room_category_id, load_dttm
    FROM maintenance_expense_fact ANTI JOIN room_category_dim USING (room_category_id)
    UNION ALL
    SELECT 'maintenance_expense_fact', 'maintenance_type_id', maintenance_type_id, load_dttm
    FROM maintenance_expense_fact ANTI JOIN room_maintenance_type_dim USING (maintenance_type_id)
) orphans(table_name, column_name, key_value, load_dttm)
WHERE key_value IS NOT NULL
GROUP BY ALL

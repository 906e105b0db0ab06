SELECT table_name, business_key, name, current_price, additional_info,
    TIMESTAMP '2024-01-01' AS last_update, true AS is_active_in_source
FROM (
    SELECT 'room_category_dim', room_category_id, category_name, current_price, NULL,
        last_update, load_dttm
    FROM valid_rooms WHERE is_active_in_source
    UNION ALL
    SELECT 'room_maintenance_type_dim', maintenance_type_id, type, current_price, 'no info',
        last_update, load_dttm
    FROM valid_types WHERE is_active_in_source
) offers(table_name, business_key, name, current_price, additional_info, changed, delivered)
QUALIFY row_number() OVER (
    PARTITION BY table_name, business_key
    ORDER BY changed, delivered DESC, name DESC, current_price DESC) = 1

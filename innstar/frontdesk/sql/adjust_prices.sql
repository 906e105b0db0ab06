WITH prices(table_name, business_key, old_price, is_active, last_update) AS (
    SELECT 'room_category_dim', room_category_id, current_price, is_active_in_source, last_update
    FROM current_rooms
    UNION ALL
    SELECT 'room_maintenance_type_dim', maintenance_type_id, current_price, is_active_in_source,
        last_update
    FROM current_types
), wishes AS (
    SELECT table_name, business_key,
        list((100 * price_delta)::BIGINT ORDER BY requested_at, request_id) AS cents
    FROM change_requests
    WHERE price_delta IS NOT NULL
    GROUP BY ALL
)
SELECT p.table_name, p.business_key, old_price,
    (0.01 * list_reduce(
        list_prepend((100 * old_price)::BIGINT, coalesce(cents, [])),
        lambda price, step: if(
            p.table_name = 'room_category_dim', greatest(price + step, 8000), price + step)
    ))::DECIMAL(22, 2) AS new_price,
    if(cents IS NULL, last_update, TIMESTAMP '2026-01-02') AS last_update
FROM prices p
LEFT JOIN wishes w ON w.table_name = p.table_name AND w.business_key = p.business_key AND is_active

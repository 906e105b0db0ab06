WITH delivered(table_name, changed, load_dttm) AS (
    SELECT 'guests_dim', last_update, load_dttm FROM guests_dim
    UNION ALL
    SELECT 'room_category_dim', last_update, load_dttm FROM room_category_dim
    UNION ALL
    SELECT 'room_maintenance_type_dim', last_update, load_dttm FROM room_maintenance_type_dim
    UNION ALL
    SELECT 'booking_dim', last_update, load_dttm FROM booking_dim
    UNION ALL
    SELECT 'booking_fact', created_at, load_dttm FROM booking_fact
    UNION ALL
    SELECT 'stay_fact', created_at, load_dttm FROM stay_fact
    UNION ALL
    SELECT 'revenue_fact', created_at, load_dttm FROM revenue_fact
    UNION ALL
    SELECT 'maintenance_expense_fact', created_at, load_dttm FROM maintenance_expense_fact
)
SELECT table_name, date_trunc('month', load_dttm)::DATE AS load_month,
    count(*) AS row_count,
    count(*) - count(changed) AS undated_rows,
    count(*) FILTER (load_dttm < changed) AS early_rows,
    count(*) FILTER (load_dttm >= changed + INTERVAL 1 HOUR) AS missed_rows,
    count(*) FILTER (load_dttm >= changed + INTERVAL 25 HOUR) AS missed_with_day_lag,
    max(epoch_us(load_dttm) - epoch_us(changed)) AS max_delay_micros
FROM delivered
GROUP BY table_name, load_month

SELECT f.room_category_id,
    count(*) AS inclusive_rows,
    sum(amount)::DECIMAL(22, 2) AS inclusive_amount,
    count(*) FILTER (created_at IS DISTINCT FROM ends_at) AS half_open_rows,
    sum(if(created_at = ends_at, 0, amount))::DECIMAL(22, 2) AS half_open_amount
FROM valid_revenue f
JOIN room_versions v ON f.room_category_id = v.room_category_id
    AND created_at BETWEEN valid_from AND coalesce(ends_at, 'infinity')
GROUP BY f.room_category_id

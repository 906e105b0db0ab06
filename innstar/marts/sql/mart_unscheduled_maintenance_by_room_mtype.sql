SELECT category_name, type AS maintenance_type,
    sum(amount)::DECIMAL(22, 2) AS unscheduled_maintenance_sum,
    count(*) AS unscheduled_maintenance_count
FROM loaded_expenses
WHERE is_unscheduled
GROUP BY ALL

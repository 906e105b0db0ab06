SELECT type, date_trunc('month', created_at)::DATE AS posting_month,
    count(*) AS expenses,
    count(*) FILTER (amount <> current_price) AS off_list,
    sum(amount)::DECIMAL(22, 2) AS posted,
    sum(current_price)::DECIMAL(22, 2) AS listed
FROM valid_expenses f
ASOF JOIN type_rows t ON f.maintenance_type_id = t.maintenance_type_id AND created_at >= last_update
WHERE alive
GROUP BY type, posting_month

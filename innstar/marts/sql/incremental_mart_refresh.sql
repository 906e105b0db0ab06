SELECT date_trunc('month', date)::DATE AS month_start, category_name,
    count(*) AS postings,
    sum(amount)::DECIMAL(22, 2) AS revenue,
    max(1 + (load_dttm > '2025-01-01')::INT + (load_dttm > '2025-07-01')::INT) AS last_run
FROM loaded_revenue
GROUP BY ALL

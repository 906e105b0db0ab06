WITH groups AS (
    SELECT month_name, sum(amount) AS amount, (100 * sum(amount))::HUGEINT AS cents, count(*) AS n
    FROM loaded_revenue JOIN calendar ON full_date = date
    GROUP BY ALL
), total AS (
    SELECT nullif((100 * sum(amount))::HUGEINT, 0) AS all_cents, count(*) AS all_n
    FROM loaded_revenue
)
SELECT month_name,
    CAST((200000 * cents + all_cents) // (2 * all_cents) * 0.001 AS DECIMAL(6, 3))
        AS percentage_of_total_income,
    amount::DECIMAL(22, 2) AS revenue,
    CAST((200000 * n + all_n) // (2 * all_n) * 0.001 AS DECIMAL(6, 3)) AS percentage_of_total_stays,
    n AS stays_count
FROM groups, total

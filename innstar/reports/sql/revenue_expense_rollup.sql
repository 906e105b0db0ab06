WITH amounts AS (
    SELECT category_name, earned, spent, strftime(date, '%Y') AS y,
        y || '-Q' || quarter(date) AS q, strftime(date, '%Y-%m') AS m
    FROM (
        SELECT category_name, date, amount AS earned, 0 AS spent FROM loaded_revenue
        UNION ALL
        SELECT category_name, date, 0, amount FROM loaded_expenses
    ) JOIN calendar ON full_date = date
)
SELECT category_name, coalesce(m, q, y, 'all') AS period,
    sum(earned)::DECIMAL(22, 2) AS revenue,
    sum(spent)::DECIMAL(22, 2) AS expenses,
    (sum(earned) - sum(spent))::DECIMAL(22, 2) AS margin
FROM amounts
GROUP BY category_name, ROLLUP (y, q, m)

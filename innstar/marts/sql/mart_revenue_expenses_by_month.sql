SELECT month_name,
    sum(earned)::DECIMAL(22, 2) AS month_revenue,
    sum(spent)::DECIMAL(22, 2) AS month_expenses
FROM (
    SELECT date, category_name, amount AS earned FROM loaded_revenue
    UNION ALL BY NAME
    SELECT date, category_name, amount AS spent FROM loaded_expenses
) JOIN calendar ON full_date = date
GROUP BY ALL
HAVING count(earned) > 0 AND count(spent) > 0

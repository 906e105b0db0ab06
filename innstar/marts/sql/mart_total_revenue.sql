SELECT sum(amount)::DECIMAL(22, 2) AS "sum" FROM loaded_revenue

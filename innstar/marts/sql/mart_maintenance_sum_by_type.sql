SELECT type, sum(amount)::DECIMAL(22, 2) AS total_amount FROM loaded_expenses GROUP BY ALL

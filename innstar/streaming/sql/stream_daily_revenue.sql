SELECT date, room_category_id,
    count(*) AS postings, sum(amount)::DECIMAL(22, 2) AS revenue, max(created_at) AS last_created_at
FROM valid_revenue
GROUP BY ALL

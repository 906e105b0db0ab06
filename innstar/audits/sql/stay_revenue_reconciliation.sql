WITH bills AS (
    SELECT room_category_id, checkout_date AS date, count(*) AS n, sum(total_paid) AS total
    FROM valid_stays JOIN latest_bookings USING (booking_id)
    GROUP BY ALL
), postings AS (
    SELECT room_category_id, date, count(*) AS n, sum(amount) AS total FROM valid_revenue GROUP BY ALL
)
SELECT room_category_id, date,
    coalesce(b.n, 0) AS stay_rows, coalesce(b.total, 0)::DECIMAL(22, 2) AS paid,
    coalesce(p.n, 0) AS revenue_rows, coalesce(p.total, 0)::DECIMAL(22, 2) AS revenue
FROM bills b FULL JOIN postings p USING (room_category_id, date)
WHERE stay_rows <> revenue_rows OR paid <> revenue

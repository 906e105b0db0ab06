WITH bills AS (
    SELECT s.*, b.room_category_id FROM valid_stays s JOIN latest_bookings b USING (booking_id)
)
SELECT booking_id, created_at, s.room_category_id, total_nights, current_price AS price, total_paid,
    (current_price::DECIMAL(23, 2) * total_nights)::DECIMAL(23, 2) AS expected_paid
FROM bills s
ASOF JOIN room_changes r ON s.room_category_id = r.room_category_id AND created_at >= last_update
WHERE total_paid <> expected_paid

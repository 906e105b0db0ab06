SELECT *, TIMESTAMP '2026-01-02' AS run_time
FROM valid_bookings
WHERE guest_id IN (SELECT guest_id FROM guests_dim)
  AND room_category_id IN (SELECT room_category_id FROM room_category_dim)

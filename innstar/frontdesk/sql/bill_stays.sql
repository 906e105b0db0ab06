SELECT booking_id, room_category_id, checkout_date AS date, days_late, days_extend, rating,
    expected_length_of_stay::BIGINT + days_extend * (days_late >= expected_length_of_stay)::INT
        AS total_nights,
    (current_price::DECIMAL(23, 2) * total_nights)::DECIMAL(23, 2) AS total_paid,
    TIMESTAMP '2026-01-02' AS created_at
FROM valid_arrivals
JOIN current_states USING (booking_id)
JOIN latest_bookings USING (booking_id)
JOIN current_rooms USING (room_category_id)
WHERE status = 'waiting'
QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY booking_id)

SELECT booking_id, guest_id, checkin_date, category_name, expected_length_of_stay,
    (current_price::DECIMAL(23, 2) * expected_length_of_stay)::DECIMAL(23, 2) AS lost_revenue
FROM (
    SELECT booking_id FROM current_states WHERE status = 'waiting'
    EXCEPT
    SELECT booking_id FROM valid_arrivals
)
JOIN current_states USING (booking_id)
LEFT JOIN latest_bookings USING (booking_id)
LEFT JOIN current_rooms USING (room_category_id)

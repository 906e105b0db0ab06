SELECT booking_id, guest_id, visit_purpose, checkin_date, checkout_date,
    nationality, country_of_residence, category_name, current_price, status,
    expected_length_of_stay::BIGINT + days_extend - days_late AS stay_length,
    rating, total_nights, total_paid
FROM booked_stays LEFT JOIN delivered_states USING (booking_id)

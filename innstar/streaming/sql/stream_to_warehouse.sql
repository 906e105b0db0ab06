SELECT booking_id, visit_purpose,
    strftime(checkin_date, '%Y%m%d')::INT AS checkin_date_id,
    strftime(checkout_date, '%Y%m%d')::INT AS checkout_date_id,
    guest_id, country_of_residence, category_name, current_price
FROM loaded_bookings

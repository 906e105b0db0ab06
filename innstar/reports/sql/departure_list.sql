SELECT booking_id, checkin_date, checkin_date + expected_length_of_stay AS due_date,
    due_date <> checkout_date AS date_moved,
    row_number() OVER (ORDER BY due_date, booking_id) AS list_number
FROM latest_bookings JOIN delivered_states USING (booking_id)
WHERE status <> 'cancelled' AND expected_length_of_stay <= DATE '9999-12-31' - checkin_date

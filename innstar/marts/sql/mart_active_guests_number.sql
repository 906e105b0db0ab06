SELECT count(DISTINCT guest_id) AS active_guests_count FROM loaded_bookings

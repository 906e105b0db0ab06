SELECT category_name,
    least(greatest(floor((checkin_date - created_at::DATE) / 7), 0), 26)::INT AS lead_weeks,
    count(*) AS bookings,
    count(*) FILTER (status = 'cancelled') AS cancelled,
    cancelled / bookings AS cancel_rate
FROM loaded_bookings JOIN delivered_states USING (booking_id)
WHERE status IN ('checked_in', 'cancelled')
GROUP BY category_name, lead_weeks

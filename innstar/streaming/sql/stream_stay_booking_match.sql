SELECT booking_id, guest_id, room_category_id, checkin_date, b.created_at AS booked_at,
    rating, total_paid, s.created_at AS billed_at
FROM (SELECT DISTINCT * EXCLUDE (load_dttm) FROM valid_bookings) b
JOIN (SELECT DISTINCT * EXCLUDE (load_dttm) FROM valid_stays) s USING (booking_id)

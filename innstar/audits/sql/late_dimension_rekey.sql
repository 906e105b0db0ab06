SELECT * FROM (
    SELECT booking_id, guest_id, created_at, load_dttm,
        (SELECT max(last_update) FROM valid_guests g
         WHERE g.guest_id = b.guest_id AND last_update <= created_at AND g.load_dttm <= b.load_dttm)
            AS known_update,
        (SELECT max(last_update) FROM valid_guests g
         WHERE g.guest_id = b.guest_id AND last_update <= created_at) AS right_update
    FROM valid_bookings b
)
WHERE known_update IS DISTINCT FROM right_update

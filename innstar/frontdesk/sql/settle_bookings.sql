SELECT booking_id,
    CASE WHEN s.status <> 'waiting' THEN s.status
         WHEN booking_id IN (SELECT booking_id FROM valid_arrivals) THEN 'checked_in'
         ELSE 'cancelled' END AS status,
    expected_length_of_stay,
    if(s.status = 'waiting', TIMESTAMP '2026-01-02', last_update) AS last_update
FROM current_states s

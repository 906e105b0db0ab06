SELECT booking_id, 'no_status' AS issue
FROM (SELECT booking_id FROM valid_bookings UNION SELECT booking_id FROM valid_stays)
ANTI JOIN valid_states USING (booking_id)
UNION ALL
SELECT booking_id, 'no_booking'
FROM (SELECT booking_id FROM valid_states UNION SELECT booking_id FROM valid_stays)
ANTI JOIN valid_bookings USING (booking_id)
UNION ALL
SELECT booking_id, 'stay_not_checked_in'
FROM delivered_states SEMI JOIN valid_stays USING (booking_id)
WHERE status <> 'checked_in'
UNION ALL
SELECT booking_id, 'checked_in_without_stay'
FROM delivered_states ANTI JOIN valid_stays USING (booking_id)
WHERE status = 'checked_in'
UNION ALL
SELECT booking_id, 'several_stays' FROM valid_stays GROUP BY booking_id HAVING count(*) > 1

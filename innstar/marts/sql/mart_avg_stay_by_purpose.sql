SELECT visit_purpose, avg(expected_length_of_stay::BIGINT + days_extend - days_late) AS avg_stay
FROM booked_stays JOIN delivered_states USING (booking_id)
GROUP BY ALL

WITH first_run AS (
    SELECT * FROM valid_states s
    WHERE load_dttm <= '2025-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY booking_id ORDER BY load_dttm DESC, last_update DESC, s DESC) = 1
)
SELECT b.booking_id, b.status, b.expected_length_of_stay,
    CASE WHEN a.booking_id IS NULL THEN 'inserted'
         WHEN a.status = b.status AND a.expected_length_of_stay = b.expected_length_of_stay
             THEN 'unchanged'
         ELSE 'updated' END AS action
FROM delivered_states b LEFT JOIN first_run a ON a.booking_id = b.booking_id

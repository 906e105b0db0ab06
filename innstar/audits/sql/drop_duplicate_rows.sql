SELECT * EXCLUDE (load_dttm), min(load_dttm) AS load_dttm, count(*) AS copies
FROM booking_fact
GROUP BY ALL

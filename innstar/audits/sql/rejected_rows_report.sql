SELECT booking_id, days_late, days_extend, rating, total_paid, total_nights, created_at,
    concat_ws(',',
        CASE WHEN booking_id IS NULL THEN 'booking_id:null' END,
        CASE WHEN days_late IS NULL THEN 'days_late:null'
             WHEN days_late < 0 THEN 'days_late:negative' END,
        CASE WHEN days_extend IS NULL THEN 'days_extend:null'
             WHEN days_extend < 0 THEN 'days_extend:negative' END,
        CASE WHEN rating IS NULL THEN 'rating:null'
             WHEN rating < 0 THEN 'rating:negative' END,
        CASE WHEN total_paid IS NULL THEN 'total_paid:null'
             WHEN total_paid < 0 THEN 'total_paid:negative' END,
        CASE WHEN total_nights IS NULL THEN 'total_nights:null'
             WHEN total_nights < 0 THEN 'total_nights:negative' END,
        CASE WHEN created_at IS NULL THEN 'created_at:null' END
    ) AS reasons,
    count(*) AS copies
FROM stay_fact
GROUP BY booking_id, days_late, days_extend, rating, total_paid, total_nights, created_at
HAVING reasons <> ''

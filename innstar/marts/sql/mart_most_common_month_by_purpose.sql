SELECT visit_purpose, month_name, count(*) AS cnt
FROM booked_stays JOIN calendar ON full_date = checkout_date
GROUP BY ALL

SELECT month_name, category_name, count(*) AS cnt
FROM booked_stays JOIN calendar ON full_date BETWEEN checkin_date AND checkout_date
GROUP BY ALL

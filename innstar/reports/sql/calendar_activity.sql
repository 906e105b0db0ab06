SELECT strftime(full_date, '%Y%m%d')::INT AS date_id,
    full_date,
    year(full_date)::INT AS year,
    concat('Q', (month(full_date) + 2) // 3) AS quarter,
    month(full_date)::INT AS month,
    month_name,
    day(full_date)::INT AS day_of_month,
    strftime(full_date, '%u')::INT AS day_of_week,
    rpad(dayname(full_date), 9, ' ') AS day_name,
    strftime(full_date, '%V')::INT AS week_of_year,
    is_weekend,
    season,
    (SELECT count(*) FROM booked_stays WHERE checkin_date = full_date) AS checkins,
    (SELECT count(*) FROM booked_stays WHERE checkout_date = full_date) AS checkouts,
    (SELECT coalesce(sum(amount), 0) FROM loaded_revenue WHERE date = full_date)::DECIMAL(22, 2)
        AS revenue,
    (SELECT coalesce(sum(amount), 0) FROM loaded_expenses WHERE date = full_date)::DECIMAL(22, 2)
        AS expenses
FROM calendar

SELECT nationality, category_name, count(*) AS cnt FROM loaded_bookings GROUP BY ALL

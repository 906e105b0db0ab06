SELECT visit_purpose, category_name, count(*) AS cnt FROM booked_stays GROUP BY ALL

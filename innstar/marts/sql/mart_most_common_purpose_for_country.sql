SELECT country_of_residence, visit_purpose, count(*) AS cnt FROM booked_stays GROUP BY ALL

WITH wishes AS (
    SELECT business_key,
        last(last_name ORDER BY requested_at, request_id) FILTER (last_name IS NOT NULL) AS surname,
        last(country_of_residence ORDER BY requested_at, request_id)
            FILTER (country_of_residence IS NOT NULL) AS country
    FROM change_requests
    WHERE table_name = 'guests_dim'
    GROUP BY business_key
)
SELECT guest_id, first_name, coalesce(surname, last_name) AS last_name, gender, date_of_birth,
    nationality, coalesce(country, country_of_residence) AS country_of_residence, is_active_in_source,
    if(coalesce(surname, country) IS NULL, last_update, TIMESTAMP '2026-01-02') AS last_update
FROM current_guests LEFT JOIN wishes ON business_key = guest_id AND is_active_in_source

SELECT instant::DATE AS as_of, country_of_residence, count(*) AS guests
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) months(instant)
JOIN guest_versions ON valid_from <= instant AND instant < coalesce(ends_at, 'infinity')
GROUP BY ALL

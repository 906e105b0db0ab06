SELECT ((20260228 - strftime(date_of_birth, '%Y%m%d')::INT) // 10000)::INT AS age, count(*) AS number
FROM (
    SELECT * FROM guest_rows QUALIFY last_update = max(last_update) OVER (PARTITION BY guest_id)
)
WHERE alive
GROUP BY ALL

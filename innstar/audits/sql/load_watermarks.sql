SELECT layer, table_name, watermark,
    count(DISTINCT start_time) FILTER (is_since) AS runs_since,
    count(DISTINCT start_time) FILTER (is_since AND status = 'failed') AS failed_since
FROM (
    SELECT *,
        max(start_time) FILTER (status = 'success') OVER (PARTITION BY layer, table_name) AS watermark,
        (start_time <= watermark) IS NOT TRUE AS is_since
    FROM load_logs
)
GROUP BY layer, table_name, watermark

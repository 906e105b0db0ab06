SELECT layer, table_name, start_time,
    if(ended, status, 'started') AS status,
    if(ended, end_time, NULL) AS end_time,
    if(ended, records_processed, NULL) AS records_processed,
    if(status = 'success', epoch_us(end_time) - epoch_us(start_time), NULL) AS load_micros,
    if(ended, error_message, NULL) AS error_message
FROM (SELECT *, status IN ('failed', 'success') AS ended FROM load_logs) entry
QUALIFY row_number() OVER (
    PARTITION BY layer, table_name, start_time ORDER BY ended DESC, entry.status) = 1

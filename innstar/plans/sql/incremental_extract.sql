SELECT room_category_id, date, amount, created_at, TIMESTAMP '2026-01-02' AS run_time
FROM revenue_fact
WHERE created_at <= TIMESTAMP '2026-01-02'
  AND created_at > ALL (
      SELECT start_time FROM load_logs
      WHERE layer = 'stage' AND table_name = 'revenue_fact' AND status = 'success')

WITH windows AS (
  SELECT snapshot_id, run_type = 'monthly' AS monthly,
    if(monthly, date_trunc('month', snapshot_ts) - INTERVAL 1 MONTH,
      date_trunc('day', snapshot_ts) - INTERVAL 1445 MINUTE) AS window_start,
    if(monthly, date_trunc('month', snapshot_ts), NULL) AS window_end
  FROM snapshot_runs
), typed AS $typed_records, times AS (
  SELECT record_no, id, true AS monthly, start_ts AS t FROM typed
  UNION ALL SELECT record_no, id, false, source_updated_at FROM typed
)
SELECT snapshot_id, window_start, window_end,
  count(record_no) AS records, count(DISTINCT id) AS incidents
FROM windows w LEFT JOIN times r
  ON r.monthly = w.monthly AND t >= window_start AND t < coalesce(window_end, 'infinity')
GROUP BY ALL

SELECT snapshot_id, count(incident_id) AS rows_loaded,
  count(*) FILTER (source_updated_at < since_ts) AS late_rows,
  count(*) FILTER (source_updated_at > r.snapshot_ts) AS future_rows,
  max((epoch_us(since_ts) - epoch_us(source_updated_at)) // 1000000)
    FILTER (source_updated_at < since_ts) AS max_late_seconds
FROM snapshot_runs r LEFT JOIN bronze_incidents USING (snapshot_id)
WHERE since_ts IS NOT NULL GROUP BY ALL

-- The log rows `batch` with the column names of the current table.
SELECT * EXCLUDE (snapshot_id, snapshot_ts, run_type, query_name),
  snapshot_id AS last_snapshot_id, snapshot_ts AS last_snapshot_ts,
  run_type AS last_run_type, query_name AS last_query_name
FROM batch

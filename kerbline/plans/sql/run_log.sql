SELECT snapshot_id, max(snapshot_ts) AS snapshot_ts, max(run_type) AS run_type,
  max(query_name) AS query_name, count(*) AS rows_loaded,
  count(DISTINCT incident_id) AS distinct_incidents,
  min(source_updated_at) AS min_source_updated_at, max(source_updated_at) AS max_source_updated_at,
  timestamptz '2026-03-01 00:00:00+00' AS loaded_at
FROM bronze_incidents GROUP BY snapshot_id

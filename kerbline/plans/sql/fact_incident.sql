SELECT incident_id, location_key, start_ts, modified_ts, source_created_at, source_updated_at,
  "count", source_row_id, source_version, last_snapshot_id, last_snapshot_ts, last_run_type,
  last_query_name, loaded_at
FROM $location_key_current

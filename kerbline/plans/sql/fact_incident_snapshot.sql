SELECT snapshot_id, snapshot_ts, incident_id, location_key, start_ts, modified_ts,
  source_updated_at, "count", run_type, query_name
FROM $location_key_snapshot

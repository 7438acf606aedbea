WITH raw AS (FROM bronze_incidents)
SELECT snapshot_id, snapshot_ts, run_type, query_name, incident_id, start_ts, modified_ts,
  quadrant, longitude, latitude, "count", source_created_at, source_updated_at, location_key
FROM $keyed WHERE location_key IS NOT NULL

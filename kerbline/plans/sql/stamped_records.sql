-- Every typed record as a log row of the daily run.
SELECT record_no, '20260301000000_daily_incremental_xxxxxx' AS snapshot_id,
  timestamptz '2026-03-01 00:00:00+00' AS snapshot_ts,
  'daily' AS run_type, 'incremental' AS query_name,
  incident_id, incident_info, description, start_ts, modified_ts, quadrant, longitude, latitude,
  "count", source_row_id, source_version, source_created_at, source_updated_at, faulty_fields
FROM $typed_records

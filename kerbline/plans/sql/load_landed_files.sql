SELECT file_path, unnest(json_transform(d, '{
  "snapshot_id": "varchar", "snapshot_ts": "timestamptz", "run_type": "varchar",
  "query_name": "varchar", "incident_id": "varchar", "incident_info": "varchar",
  "description": "varchar", "start_ts": "timestamptz", "modified_ts": "timestamptz",
  "quadrant": "varchar", "longitude": "double", "latitude": "double", "count": "bigint",
  "source_row_id": "varchar", "source_version": "varchar",
  "source_created_at": "timestamptz", "source_updated_at": "timestamptz"}'))
FROM (FROM $file_lines QUALIFY bool_and(good) OVER (PARTITION BY file_path))

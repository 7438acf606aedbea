SELECT snapshot_id, count(*) AS rows_loaded, count(DISTINCT incident_id) AS distinct_incidents,
  max(source_updated_at) AS max_source_updated_at
FROM $load_landed_files GROUP BY ALL

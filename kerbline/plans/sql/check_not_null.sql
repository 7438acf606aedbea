WITH filled AS (
  SELECT 'bronze_incidents' AS model, count(*) AS total_rows,
    count(COLUMNS(['snapshot_id', 'incident_id', 'source_updated_at'])) FROM bronze_incidents
  UNION ALL BY NAME SELECT 'silver_incidents' AS model, count(*) AS total_rows,
    count(COLUMNS(['incident_id', 'source_updated_at'])) FROM silver_incidents
  UNION ALL BY NAME SELECT 'dim_incident' AS model, count(*) AS total_rows,
    count(COLUMNS(['incident_id'])) FROM $dim_incident
  UNION ALL BY NAME SELECT 'dim_incident_history' AS model, count(*) AS total_rows,
    count(COLUMNS(['incident_id', 'valid_from', 'is_current'])) FROM $dim_incident_history
  UNION ALL BY NAME SELECT 'dim_location' AS model, count(*) AS total_rows,
    count(COLUMNS(['location_key', 'quadrant'])) FROM $dim_location
  UNION ALL BY NAME SELECT 'fact_incident' AS model, count(*) AS total_rows,
    count(COLUMNS(['incident_id'])) FROM $fact_incident
  UNION ALL BY NAME SELECT 'fact_incident_snapshot' AS model, count(*) AS total_rows,
    count(COLUMNS(['snapshot_id', 'incident_id', 'location_key'])) FROM $fact_incident_snapshot
  UNION ALL BY NAME SELECT 'fact_snapshot_enriched' AS model, count(*) AS total_rows,
    count(COLUMNS(['snapshot_id', 'incident_id', 'snapshot_ts', 'used_current_fallback',
      'incident_info_asof', 'description_asof'])) FROM $fact_snapshot_enriched
  UNION ALL BY NAME SELECT 'run_log' AS model, count(*) AS total_rows,
    count(COLUMNS(['snapshot_id', 'snapshot_ts', 'run_type', 'query_name', 'rows_loaded',
      'max_source_updated_at'])) FROM $run_log
)
SELECT model, column_name, total_rows - n AS null_rows, total_rows
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (model, total_rows)) INTO NAME column_name VALUE n)

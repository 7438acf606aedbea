SELECT *, count(*) AS row_count FROM (
  SELECT 'silver_incidents', 'incident_id', incident_id FROM silver_incidents
  UNION ALL SELECT 'dim_incident', 'incident_id', incident_id FROM $dim_incident
  UNION ALL SELECT 'dim_location', 'location_key', location_key FROM $dim_location
  UNION ALL SELECT 'run_log', 'snapshot_id', snapshot_id FROM $run_log
  UNION ALL SELECT 'source_records', 'id', id FROM source_records
) keys(model, column_name, repeated_value)
WHERE repeated_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1

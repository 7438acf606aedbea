SELECT *, count(*) AS row_count FROM (
  SELECT 'fact_snapshot_enriched', incident_id, snapshot_id, NULL FROM $fact_snapshot_enriched
  UNION ALL SELECT 'dim_incident_history', incident_id, NULL, valid_from FROM $dim_incident_history
  UNION ALL SELECT 'archived_history', incident_id, NULL, valid_from FROM archived_history
) keys(model, incident_id, snapshot_id, valid_from)
GROUP BY ALL HAVING count(*) > 1

SELECT 'dim_incident' AS mart, count(*) AS row_count, count(DISTINCT incident_id) AS id_count,
  NULL::bigint AS day_count
FROM $dim_incident
UNION ALL
SELECT 'dim_incident_history', count(*), count(DISTINCT incident_id),
  count(DISTINCT valid_from::date)
FROM $dim_incident_history
UNION ALL
SELECT 'dim_location', count(*), count(DISTINCT location_key), NULL FROM $dim_location
UNION ALL
SELECT 'fact_incident', count(*), count(DISTINCT incident_id), count(DISTINCT loaded_at::date)
FROM $fact_incident
UNION ALL
SELECT 'fact_incident_snapshot', count(*), count(DISTINCT incident_id),
  count(DISTINCT snapshot_ts::date)
FROM $fact_incident_snapshot
UNION ALL
SELECT 'fact_snapshot_enriched', count(*), count(DISTINCT incident_id),
  count(DISTINCT snapshot_ts::date)
FROM $fact_snapshot_enriched
UNION ALL
SELECT 'run_log', count(*), count(DISTINCT snapshot_id), NULL FROM $run_log

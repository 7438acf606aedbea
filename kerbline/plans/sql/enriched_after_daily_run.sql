WITH batch AS $daily_batch,
new_log AS (FROM bronze_incidents UNION ALL FROM batch),
new_current AS $batch_merged
FROM (
  WITH bronze_incidents AS (FROM new_log), silver_incidents AS (FROM new_current)
  FROM $fact_snapshot_enriched
)
WHERE EXISTS (FROM batch)

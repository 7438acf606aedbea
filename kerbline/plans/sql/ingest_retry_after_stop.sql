WITH batch AS $pulled_rows
SELECT moment,
  (SELECT count(*) FROM bronze_incidents) + appends * (SELECT count(*) FROM batch) AS log_rows,
  (SELECT count(DISTINCT snapshot_id) FROM bronze_incidents)
    + if(EXISTS (FROM batch), appends, 0) AS log_snapshots,
  if(appends = 2, (SELECT count(*) FROM $batch_merged), (SELECT count(*) FROM silver_incidents))
    AS current_rows,
  coalesce(
    if(appends = 2, (SELECT max(source_updated_at) FROM batch), NULL),
    $resume_point + INTERVAL 5 MINUTE
  ) AS watermark
FROM (VALUES ('before', 0), ('stopped', 1), ('recovered', 2)) moments(moment, appends)

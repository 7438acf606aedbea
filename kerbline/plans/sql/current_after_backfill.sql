WITH batch AS $monthly_batch
SELECT * REPLACE (if(last_snapshot_id LIKE '%xxxxxx', last_snapshot_ts, loaded_at) AS loaded_at)
FROM $batch_merged

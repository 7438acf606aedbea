-- The log rows that the monthly run adds.
WITH taken AS (
  SELECT * REPLACE (
    '20260301001000_monthly_backfill_xxxxxx' AS snapshot_id,
    timestamptz '2026-03-01 00:10:00+00' AS snapshot_ts,
    'monthly' AS run_type, 'backfill' AS query_name)
  FROM $stamped_records WHERE strftime(start_ts, '%Y-%m') = '2026-02'
)
FROM $sound_batch

WITH facts AS $fact_incident_snapshot, runs AS $run_log, figures AS (
  SELECT checked_at, (SELECT max(snapshot_ts) FROM facts) AS max_snapshot_ts,
    (SELECT count(*) FROM runs) AS total_runs,
    (SELECT count(*) FROM runs WHERE snapshot_ts >= checked_at - INTERVAL 36 HOUR) AS recent_runs,
    (SELECT count(*) FROM facts
      WHERE snapshot_ts::date = (SELECT max(snapshot_ts)::date FROM facts)) AS latest_day_rows
  FROM unnest(
    ['2026-03-01 12:00:00+00', '2026-03-01 21:30:00+00', '2026-03-03 00:00:00+00']::timestamptz[]
  ) moments(checked_at)
)
SELECT checked_at, max_snapshot_ts,
  (max_snapshot_ts < checked_at - INTERVAL 36 HOUR) IS NOT TRUE AS freshness_passed,
  total_runs, recent_runs, total_runs = 0 OR recent_runs > 0 AS recent_runs_passed,
  latest_day_rows, latest_day_rows > 0 AS latest_day_volume_passed
FROM figures

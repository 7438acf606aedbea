WITH days AS (
  SELECT unnest(
    generate_series(min(snapshot_ts)::date, max(snapshot_ts)::date, INTERVAL 1 DAY))::date AS d
  FROM snapshot_runs
), marked AS (
  SELECT d,
    d IN (SELECT snapshot_ts::date FROM bronze_incidents WHERE run_type = 'daily') AS loaded,
    (SELECT count(*) FROM snapshot_runs WHERE run_type = 'daily' AND snapshot_ts::date = d) AS tries
  FROM days
)
SELECT min(d) AS first_day, max(d) AS last_day, count(*) AS day_count,
  sum(tries)::bigint AS attempts
FROM (SELECT *, count(*) FILTER (loaded) OVER (ORDER BY d) AS loaded_so_far FROM marked)
WHERE NOT loaded GROUP BY loaded_so_far

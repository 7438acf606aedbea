WITH days AS (
  SELECT snapshot_ts::date AS snapshot_day, count(*) AS row_count
  FROM bronze_incidents WHERE run_type = 'daily' GROUP BY ALL
)
SELECT *, if(count(*) OVER recent >= 7, median(row_count) OVER recent, NULL) AS baseline,
  CASE WHEN baseline IS NULL THEN 'unknown' WHEN row_count > 2 * baseline THEN 'high'
    WHEN row_count < baseline / 2 THEN 'low' ELSE 'normal' END AS verdict
FROM days
WINDOW recent AS (
  ORDER BY snapshot_day RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)

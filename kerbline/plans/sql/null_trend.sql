WITH flags AS (
  SELECT snapshot_ts::date AS snapshot_day,
    COLUMNS(* EXCLUDE (snapshot_id, snapshot_ts, run_type, query_name, incident_id)) IS NULL
  FROM bronze_incidents
), days AS (
  SELECT snapshot_day, column_name, count(*) FILTER (is_null) AS null_rows, count(*) AS n
  FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (snapshot_day)) INTO NAME column_name VALUE is_null)
  GROUP BY ALL
)
SELECT snapshot_day, column_name, null_rows, null_rows / n AS null_share, (
  SELECT sum(e.null_rows) / sum(e.n) FROM days e
  WHERE e.column_name = d.column_name AND e.snapshot_day < d.snapshot_day
) AS usual_share
FROM days d

WITH typed AS $typed_records,
runs(run_name, started_at) AS (
  VALUES ('pull', timestamptz '2026-03-01 00:00:00+00'),
    ('2026-01', timestamptz '2026-02-01 00:10:00+00'),
    ('2026-02', timestamptz '2026-03-01 00:10:00+00')
),
taken AS (
  SELECT 'pull' AS run_name, * FROM typed WHERE source_updated_at >= '2026-02-15 00:00:00+00'
  UNION ALL SELECT strftime(start_ts, '%Y-%m'), * FROM typed
),
landed AS (
  SELECT run_name, count(*) AS lines, count(DISTINCT nullif(incident_id, '')) AS incidents
  FROM taken GROUP BY ALL HAVING bool_and(faulty_fields = '')
)
SELECT run_name, coalesce(lines, 0) AS rows_written, coalesce(incidents, 0) AS distinct_incidents,
  if(started_at + INTERVAL 14 DAY < '2026-03-15 00:10:00+00', rows_written, 0) AS expired_rows,
  rows_written - expired_rows AS kept_rows
FROM runs LEFT JOIN landed USING (run_name)

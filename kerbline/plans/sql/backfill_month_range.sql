WITH tallies AS (
  SELECT strftime(m.first, '%Y-%m') AS backfill_month, count(record_no) AS records,
    count(*) FILTER (faulty_fields <> '') AS invalid_records
  FROM generate_series(date '2025-08-01', date '2026-02-01', INTERVAL 1 MONTH) m(first)
  LEFT JOIN $typed_records ON date_trunc('month', start_ts) = m.first
  GROUP BY ALL
)
SELECT backfill_month,
  CASE WHEN records = 0 THEN 'empty' WHEN invalid_records > 0 THEN 'invalid' ELSE 'loaded' END
    AS status,
  records, invalid_records, if(status = 'loaded', records, 0) AS rows_loaded
FROM tallies

WITH numbered AS (
  SELECT *, row_number() OVER (
    PARTITION BY query_name ORDER BY order_ts, sys_id NULLS FIRST, record_no) - 1 AS n
  FROM (
    SELECT 'incremental' AS query_name, * FROM $records_by_update
    WHERE order_ts >= '2026-01-01 00:00:00+00'
    UNION ALL SELECT 'backfill', * FROM $extract_backfill
  )
)
SELECT query_name, (n // 1000 + 1)::int AS page_number, (n % 1000 + 1)::int AS element_no,
  record_no, id, order_ts
FROM numbered WHERE n < 10000

WITH typed AS $typed_records
SELECT 'daily' AS run_type, record_no, id, source_updated_at AS order_ts
FROM typed WHERE source_updated_at >= '2026-02-27 23:55:00+00'
UNION ALL
SELECT 'monthly', record_no, id, start_ts FROM typed WHERE strftime(start_ts, '%Y-%m') = '2026-02'

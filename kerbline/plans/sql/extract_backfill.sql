SELECT r.*, t.start_ts AS order_ts
FROM source_records r JOIN $typed_records t USING (record_no)
WHERE strftime(t.start_ts, '%Y-%m') = '2025-12'

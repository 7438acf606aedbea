SELECT r.*, t.source_updated_at AS order_ts
FROM source_records r JOIN $typed_records t USING (record_no)

SELECT record_no, start_ts, modified_ts, source_created_at, source_updated_at,
  concat_ws(',',
    CASE WHEN malformed[1] THEN 'start_dt' END,
    CASE WHEN malformed[2] THEN 'modified_dt' END,
    CASE WHEN malformed[3] THEN 'sys_created_at' END,
    CASE WHEN malformed[4] THEN 'sys_updated_at' END
  ) AS malformed_fields
FROM $typed_records

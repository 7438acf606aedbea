FROM bronze_incidents UNION ALL SELECT * EXCLUDE (record_no) FROM $valid_records

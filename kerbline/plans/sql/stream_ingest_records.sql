WITH batch AS (SELECT * EXCLUDE (record_no) FROM $valid_records)
SELECT incident_id, incident_info, description, source_updated_at,
  (SELECT count(*) FROM batch WHERE batch.incident_id = m.incident_id) AS rows_appended
FROM $batch_merged m

-- The current table after merging the one snapshot `batch`.
WITH written AS (
  SELECT c.*, timestamptz '2026-03-01 00:00:00+00' AS loaded_at
  FROM $newest_of_batch c LEFT JOIN silver_incidents s USING (incident_id)
  WHERE s.source_updated_at IS NULL OR c.source_updated_at > s.source_updated_at
    OR (c.source_updated_at = s.source_updated_at AND c.last_snapshot_ts > s.last_snapshot_ts)
)
FROM written UNION ALL FROM silver_incidents ANTI JOIN written USING (incident_id)

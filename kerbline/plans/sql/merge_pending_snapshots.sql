-- Merges each incident's pending candidates strictly one after another.
WITH RECURSIVE pending AS (
  FROM $snapshot_turns
  WHERE due > (SELECT coalesce(max(last_snapshot_ts), '-infinity') FROM silver_incidents)
), batch AS (
  SELECT * EXCLUDE (rows_seen) FROM $latest_per_snapshot
), offers AS (
  SELECT incident_id, row_number() OVER (PARTITION BY incident_id ORDER BY turn) AS step, c AS offer
  FROM (SELECT *, timestamptz '2026-03-01 00:00:00+00' AS loaded_at FROM $as_current_rows) c
  JOIN pending ON snapshot_id = last_snapshot_id
), states AS (
  SELECT incident_id, 0::bigint AS step, s AS held
  FROM silver_incidents s FULL JOIN (SELECT DISTINCT incident_id FROM offers) USING (incident_id)
  UNION ALL
  SELECT o.incident_id, o.step, if(
    held.source_updated_at IS NULL OR offer.source_updated_at > held.source_updated_at
      OR (offer.source_updated_at = held.source_updated_at
        AND offer.last_snapshot_ts > held.last_snapshot_ts),
    offer, held)
  FROM states s JOIN offers o ON o.incident_id = s.incident_id AND o.step = s.step + 1
)
SELECT unnest(arg_max(held, step)) FROM states GROUP BY incident_id

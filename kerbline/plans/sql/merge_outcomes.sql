-- Merges each incident's candidates strictly one after another.
WITH RECURSIVE offers AS (
  SELECT incident_id, row_number() OVER (PARTITION BY incident_id ORDER BY turn) AS step,
    snapshot_id, source_updated_at AS updated, snapshot_ts AS seen
  FROM $latest_per_snapshot JOIN $snapshot_turns USING (snapshot_id)
), states AS (
  SELECT incident_id, step, snapshot_id, 'inserted' AS outcome, updated, seen
  FROM offers WHERE step = 1
  UNION ALL
  SELECT o.incident_id, o.step, o.snapshot_id,
    if(s.updated IS NULL OR o.updated > s.updated OR (o.updated = s.updated AND o.seen > s.seen),
      'replaced', 'ignored') AS result,
    if(result = 'replaced', o.updated, s.updated), if(result = 'replaced', o.seen, s.seen)
  FROM states s JOIN offers o ON o.incident_id = s.incident_id AND o.step = s.step + 1
)
SELECT snapshot_id, count(*) FILTER (outcome = 'inserted') AS inserted,
  count(*) FILTER (outcome = 'replaced') AS replaced,
  count(*) FILTER (outcome = 'ignored') AS ignored
FROM states GROUP BY ALL

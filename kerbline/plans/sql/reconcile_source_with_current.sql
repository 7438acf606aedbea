WITH served AS (
  SELECT incident_id, max(source_updated_at) AS updated
  FROM $typed_records WHERE id IS NOT NULL GROUP BY ALL
)
SELECT incident_id,
  CASE
    WHEN c.incident_id IS NULL THEN 'not_loaded'
    WHEN s.incident_id IS NULL THEN 'withdrawn'
    WHEN updated > coalesce(c.source_updated_at, '-infinity') THEN 'outdated'
    WHEN coalesce(updated, '-infinity') < c.source_updated_at THEN 'ahead'
  END AS finding,
  updated AS source_updated_at, c.source_updated_at AS current_updated_at
FROM served s FULL JOIN silver_incidents c USING (incident_id)
WHERE finding IS NOT NULL

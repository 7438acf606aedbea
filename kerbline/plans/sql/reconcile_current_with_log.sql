WITH raw AS $rebuild_current
SELECT incident_id,
  CASE
    WHEN c.incident_id IS NULL THEN 'missing_in_current'
    WHEN l.incident_id IS NULL THEN 'missing_in_log'
    WHEN coalesce(c.source_updated_at, '-infinity') < l.source_updated_at THEN 'behind'
    WHEN c.source_updated_at > coalesce(l.source_updated_at, '-infinity') THEN 'ahead'
    WHEN (c.incident_info, c.description, c.start_ts, c.modified_ts,
        c.quadrant, c.longitude, c.latitude, c."count")
      IS DISTINCT FROM (l.incident_info, l.description, l.start_ts, l.modified_ts,
        l.quadrant, l.longitude, l.latitude, l."count") THEN 'content_differs'
  END AS finding,
  c.source_updated_at AS current_updated_at, l.source_updated_at AS log_updated_at
FROM $stage_current c FULL JOIN $staged l USING (incident_id)
WHERE finding IS NOT NULL

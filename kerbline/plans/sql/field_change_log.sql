WITH pairs AS (
  SELECT v, lag(v) OVER (PARTITION BY incident_id ORDER BY source_updated_at) AS p
  FROM $dedup_versions v
)
SELECT v.incident_id, v.source_updated_at, p.source_updated_at AS previous_updated_at,
  concat_ws(',',
    CASE WHEN v.incident_info IS DISTINCT FROM p.incident_info THEN 'incident_info' END,
    CASE WHEN v.description IS DISTINCT FROM p.description THEN 'description' END,
    CASE WHEN v.start_ts IS DISTINCT FROM p.start_ts THEN 'start_ts' END,
    CASE WHEN v.modified_ts IS DISTINCT FROM p.modified_ts THEN 'modified_ts' END,
    CASE WHEN v.quadrant IS DISTINCT FROM p.quadrant THEN 'quadrant' END,
    CASE WHEN v.longitude IS DISTINCT FROM p.longitude THEN 'longitude' END,
    CASE WHEN v.latitude IS DISTINCT FROM p.latitude THEN 'latitude' END,
    CASE WHEN v."count" IS DISTINCT FROM p."count" THEN 'count' END
  ) AS changed_fields
FROM pairs WHERE p IS NOT NULL AND changed_fields <> ''

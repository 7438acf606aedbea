WITH members AS (
  SELECT run_id, m.key AS member_name,
    CASE WHEN m.type = 'VARCHAR' THEN 'string'
      WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(m.type) END AS kind
  FROM (FROM $page_elements WHERE json_type(record_json) = 'OBJECT'), json_each(record_json) m
)
SELECT member_name, kind AS json_type, count(*) AS records, count(DISTINCT run_id) AS runs,
  min(started_at) AS first_seen, max(started_at) AS last_seen,
  member_name IN ('id', 'incident_info', 'description', 'start_dt', 'modified_dt', 'quadrant',
    'longitude', 'latitude', 'count', 'point', ':id', ':version', ':created_at', ':updated_at'
  ) AS expected
FROM members JOIN landed_runs USING (run_id)
GROUP BY member_name, kind

WITH RECURSIVE seen AS (
  SELECT DISTINCT incident_id, nullif(source_row_id, '') AS row_id
  FROM bronze_incidents WHERE incident_id <> ''
), reach AS (
  SELECT incident_id, incident_id AS other FROM seen
  UNION
  SELECT r.incident_id, b.incident_id
  FROM reach r JOIN seen a ON a.incident_id = r.other JOIN seen b ON b.row_id = a.row_id
)
SELECT incident_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL

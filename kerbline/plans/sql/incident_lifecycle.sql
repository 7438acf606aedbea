WITH seen AS (
  SELECT incident_id, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
    count(*) AS observations, count(DISTINCT snapshot_id) AS snapshots
  FROM bronze_incidents GROUP BY ALL
), versions AS (
  SELECT incident_id, list(description ORDER BY valid_from) AS texts
  FROM $dim_incident_history GROUP BY ALL
), places AS (
  SELECT incident_id, count(DISTINCT location_key) AS cells
  FROM $fact_incident_snapshot GROUP BY ALL
)
SELECT seen.*, coalesce(len(texts), 0) AS history_versions, coalesce(cells, 0) AS locations,
  texts[1] AS first_description, texts[-1] AS last_description
FROM seen LEFT JOIN versions USING (incident_id) LEFT JOIN places USING (incident_id)

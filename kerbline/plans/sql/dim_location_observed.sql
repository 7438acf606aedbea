SELECT location_key, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
  count(DISTINCT incident_id) AS incidents, count(d.location_key) > 0 AS in_current
FROM $fact_incident_snapshot f FULL JOIN $dim_location d USING (location_key)
GROUP BY 1

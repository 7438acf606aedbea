WITH newest AS $latest_per_snapshot
FROM (WITH bronze_incidents AS (FROM newest) FROM $fact_incident_snapshot)

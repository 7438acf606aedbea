SELECT *, count(*) AS child_rows FROM (
  SELECT 'fact_incident', 'incident_id', incident_id
  FROM $fact_incident ANTI JOIN $dim_incident USING (incident_id)
  UNION ALL SELECT 'fact_incident_snapshot', 'incident_id', incident_id
  FROM $fact_incident_snapshot ANTI JOIN $dim_incident USING (incident_id)
  UNION ALL SELECT 'fact_incident_snapshot', 'location_key', location_key
  FROM $fact_incident_snapshot ANTI JOIN $dim_location USING (location_key)
) orphans(model, column_name, missing_value)
GROUP BY ALL

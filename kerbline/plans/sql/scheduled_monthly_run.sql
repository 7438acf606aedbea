WITH added AS (FROM $daily_batch UNION ALL FROM $monthly_batch),
new_log AS (FROM bronze_incidents UNION ALL FROM added)
FROM (WITH bronze_incidents AS (FROM new_log) FROM $dim_incident_history)
WHERE EXISTS (FROM added)

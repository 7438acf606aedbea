SELECT column_name, heavy_value, count(*) AS estimated_rows
FROM (
  UNPIVOT bronze_incidents ON incident_id, incident_info, description
  INTO NAME column_name VALUE heavy_value
)
GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM bronze_incidents)

SELECT if(upper(quadrant) IN ('NW', 'NE', 'SW', 'SE'), upper(quadrant), 'OTHER') AS area,
  date_trunc('hour', start_ts) AS hour_start, count(DISTINCT incident_id) AS incidents
FROM bronze_incidents WHERE start_ts IS NOT NULL GROUP BY ALL

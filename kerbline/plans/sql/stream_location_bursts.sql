WITH gaps AS (
  SELECT *, start_ts - lag(start_ts) OVER (PARTITION BY location_key ORDER BY start_ts) AS gap
  FROM $fact_incident_snapshot WHERE start_ts IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (gap > INTERVAL 2 HOUR)
    OVER (PARTITION BY location_key ORDER BY start_ts) AS burst
  FROM gaps
)
SELECT location_key, min(start_ts) AS first_start, max(start_ts) AS last_start,
  count(DISTINCT incident_id) AS incidents
FROM numbered GROUP BY location_key, burst HAVING incidents >= 2

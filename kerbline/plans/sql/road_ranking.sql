WITH places AS (
  SELECT trim(regexp_replace(lower(incident_info), '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g')) AS text,
    start_ts
  FROM silver_incidents
)
SELECT regexp_replace(text, ' (and|near) .*', '') AS road, count(*) AS incidents,
  max(start_ts) AS last_start_ts, rank() OVER (ORDER BY incidents DESC) AS place
FROM places WHERE text <> '' GROUP BY road

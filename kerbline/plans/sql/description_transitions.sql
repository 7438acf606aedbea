WITH history AS $dim_incident_history
SELECT a.description AS from_description, b.description AS to_description,
  count(*) AS transitions, count(DISTINCT a.incident_id) AS incidents,
  avg(epoch_us(b.valid_from) - epoch_us(a.valid_from)) / 1e6 AS mean_seconds
FROM history a JOIN history b ON a.incident_id = b.incident_id AND a.valid_to = b.valid_from
WHERE a.description <> b.description GROUP BY ALL

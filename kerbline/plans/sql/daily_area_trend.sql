WITH used AS (
  SELECT *, start_ts::date AS start_day FROM $incidents_by_area WHERE start_ts IS NOT NULL
), days AS (
  SELECT unnest(generate_series(min(start_day), max(start_day), INTERVAL 1 DAY))::date AS start_day
  FROM used
)
SELECT area, start_day, count(incident_id) AS incidents,
  coalesce(sum("count"), 0)::bigint AS total_count,
  avg(incidents) OVER (PARTITION BY area ORDER BY start_day ROWS 6 PRECEDING) AS mean_7d
FROM (SELECT DISTINCT area, unnest((SELECT list(start_day) FROM days)) AS start_day FROM used)
LEFT JOIN used USING (area, start_day)
GROUP BY area, start_day

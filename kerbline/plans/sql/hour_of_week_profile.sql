SELECT area, isodow(start_ts)::int AS iso_weekday, hour(start_ts)::int AS start_hour,
  count(*) AS incidents, incidents / sum(incidents) OVER (PARTITION BY area) AS area_share
FROM $incidents_by_area WHERE start_ts IS NOT NULL GROUP BY 1, 2, 3

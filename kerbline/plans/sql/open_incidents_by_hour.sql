WITH spans AS (
  SELECT area, incident_id, start_ts, modified_ts,
    unnest(range(date_trunc('hour', start_ts), modified_ts, INTERVAL 1 HOUR)) AS hour_start
  FROM $incidents_by_area WHERE modified_ts > start_ts
), crowds AS (
  -- How many are open at the first instant of each incident within each hour.
  SELECT area, hour_start, a.incident_id, count(*) AS open_then
  FROM spans a JOIN spans b USING (area, hour_start)
  WHERE b.start_ts <= greatest(a.start_ts, hour_start)
    AND b.modified_ts > greatest(a.start_ts, hour_start)
  GROUP BY ALL
)
SELECT area, hour_start, count(*) AS open_incidents, max(open_then) AS peak_open
FROM crowds GROUP BY ALL

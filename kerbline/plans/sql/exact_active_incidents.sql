WITH seen AS (SELECT DISTINCT snapshot_ts::date AS d, incident_id FROM bronze_incidents)
SELECT snapshot_day,
  count(DISTINCT incident_id) FILTER (d = snapshot_day) AS incidents_1d,
  count(DISTINCT incident_id) FILTER (d >= snapshot_day - 6) AS incidents_7d,
  count(DISTINCT incident_id) AS incidents_28d
FROM (SELECT DISTINCT d AS snapshot_day FROM seen)
JOIN seen ON d BETWEEN snapshot_day - 27 AND snapshot_day
GROUP BY ALL

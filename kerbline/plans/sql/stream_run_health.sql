SELECT snapshot_id, count(*) AS rows_loaded, count(*) - count(source_updated_at) AS undated_rows,
  count(*) - count(location_key) AS unlocated_rows,
  count(*) FILTER (quadrant NOT IN ('NW', 'NE', 'SW', 'SE')) AS odd_quadrant_rows,
  max(source_updated_at) AS max_source_updated_at
FROM (WITH raw AS (FROM bronze_incidents) FROM $keyed)
GROUP BY ALL

WITH RECURSIVE dense AS (
  SELECT round(latitude * 1000)::bigint AS y, round(longitude * 1000)::bigint AS x, count(*) AS n
  FROM $positioned_incidents GROUP BY ALL HAVING n >= 5
), reach AS (
  SELECT y AS lat_cell, x AS lon_cell, n AS incidents, * FROM dense
  UNION
  SELECT lat_cell, lon_cell, incidents, d.*
  FROM reach r JOIN dense d ON d.y BETWEEN r.y - 1 AND r.y + 1 AND d.x BETWEEN r.x - 1 AND r.x + 1
)
SELECT lat_cell, lon_cell, incidents,
  min(y) AS zone_lat_cell, first(x ORDER BY y, x) AS zone_lon_cell,
  count(*) AS zone_cells, sum(n)::bigint AS zone_incidents
FROM reach GROUP BY ALL

WITH events AS (
  SELECT incident_id AS id, epoch_us(start_ts) AS t, latitude AS y, longitude AS x
  FROM $positioned_incidents
)
SELECT a.id AS first_id, b.id AS second_id,
  2 * 6371000 * asin(sqrt(pow(sin(radians(b.y - a.y) / 2), 2)
    + cos(radians(a.y)) * cos(radians(b.y)) * pow(sin(radians(b.x - a.x) / 2), 2))) AS distance_m,
  (b.t - a.t) // 1000000 AS gap_seconds
FROM events a JOIN events b ON b.t BETWEEN a.t AND a.t + 1800000000
WHERE (a.t < b.t OR a.id < b.id) AND distance_m <= 250

WITH RECURSIVE parents AS (
  SELECT second_id AS incident_id,
    first(first_id ORDER BY start_ts DESC, first_id DESC) AS parent_id
  FROM $nearby_incident_pairs JOIN silver_incidents ON incident_id = first_id
  GROUP BY second_id
), walks AS (
  SELECT *, parent_id AS reached, 1::bigint AS steps FROM parents
  UNION ALL
  SELECT w.incident_id, w.parent_id, p.parent_id, steps + 1
  FROM walks w JOIN parents p ON p.incident_id = w.reached
)
SELECT incident_id, parent_id, arg_max(reached, steps) AS root_id, max(steps) AS depth
FROM walks GROUP BY ALL

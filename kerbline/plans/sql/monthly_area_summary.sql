SELECT coalesce(m, 'ALL') AS start_month, coalesce(a, 'ALL') AS area, count(*) AS incidents,
  coalesce(sum("count"), 0)::bigint AS total_count, count(DISTINCT location_key) AS locations
FROM (SELECT *, coalesce(start_month, 'UNKNOWN') AS m, area AS a FROM $incidents_by_area)
GROUP BY CUBE (m, a)

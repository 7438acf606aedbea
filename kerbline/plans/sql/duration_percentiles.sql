SELECT start_month, area, count(*) AS incidents,
  list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
  list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds,
  avg(seconds) AS mean_seconds
FROM (
  SELECT *, (epoch_us(modified_ts) - epoch_us(start_ts)) // 1000000 AS seconds
  FROM $incidents_by_area WHERE modified_ts >= start_ts
)
GROUP BY start_month, area

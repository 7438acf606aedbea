SELECT start_month, quadrant,
  row_number() OVER (PARTITION BY start_month, quadrant ORDER BY incidents DESC, location_key)::int
    AS place,
  location_key, latitude, longitude, incidents
FROM (
  SELECT start_month, location_key, count(*) AS incidents FROM $incidents_by_area
  WHERE start_ts IS NOT NULL AND area <> 'OTHER' GROUP BY ALL
) JOIN $dim_location USING (location_key)
QUALIFY place <= 10

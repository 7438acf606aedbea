SELECT DISTINCT location_key, quadrant, latitude_bucket AS latitude, longitude_bucket AS longitude
FROM $location_key_current WHERE location_key IS NOT NULL

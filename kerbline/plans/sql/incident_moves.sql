WITH versions AS (
  FROM bronze_incidents WHERE source_updated_at IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY incident_id, source_updated_at
    ORDER BY snapshot_ts DESC, snapshot_id DESC, source_row_id DESC, source_version DESC,
      longitude DESC, latitude DESC
  ) = 1
), steps AS (
  SELECT incident_id, source_updated_at, lag(latitude) OVER updates AS from_latitude,
    lag(longitude) OVER updates AS from_longitude, latitude, longitude
  FROM (WITH silver_incidents AS (FROM versions) FROM $positioned_incidents)
  WINDOW updates AS (PARTITION BY incident_id ORDER BY source_updated_at)
)
SELECT *, 2 * 6371000 * asin(sqrt(
  pow(sin(radians(latitude - from_latitude) / 2), 2)
  + cos(radians(from_latitude)) * cos(radians(latitude))
    * pow(sin(radians(longitude - from_longitude) / 2), 2)
)) AS distance_m
FROM steps WHERE latitude <> from_latitude OR longitude <> from_longitude

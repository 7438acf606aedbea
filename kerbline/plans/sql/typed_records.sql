-- Every raw record with its typed values, the verdict on its point and its faulty fields.
WITH texts AS (
  SELECT *, list_transform(
    [start_dt, modified_dt, sys_created_at, sys_updated_at,
     longitude, latitude, coalesce("count", '1'), quadrant, point.type],
    lambda t: regexp_replace(t, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
  ) AS bare
  FROM source_records
), parsed AS (
  SELECT *,
    list_transform(bare[1:4], lambda t: CASE WHEN regexp_full_match(t,
      '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?')
      THEN try_cast(regexp_replace(t, '^(.{16})([Z+-]|$)', '\1:00\2') AS timestamptz) END) AS times,
    list_transform(bare[5:7], lambda t: CASE WHEN regexp_full_match(lower(t),
      '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)')
      THEN try_cast(t AS double) END) AS numbers
  FROM texts
)
SELECT * EXCLUDE (bare, times, numbers, incident_info, quadrant, longitude, latitude, "count"),
  id AS incident_id,
  nullif(trim(regexp_replace(incident_info, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g')), '') AS place,
  place AS incident_info,
  times[1] AS start_ts, times[2] AS modified_ts,
  times[3] AS source_created_at, times[4] AS source_updated_at,
  nullif(upper(bare[8]), '') AS quadrant,
  numbers[1] AS longitude, numbers[2] AS latitude,
  try_cast(trunc(numbers[3]) AS bigint) AS reports, reports AS "count",
  sys_id AS source_row_id, sys_version AS source_version,
  list_transform([1, 2, 3, 4], lambda i: bare[i] <> '' AND times[i] IS NULL) AS malformed,
  CASE
    WHEN point IS NULL THEN 'absent'
    WHEN lower(bare[9]) IS DISTINCT FROM 'point' THEN 'bad_type'
    WHEN len(point.coordinates) IS DISTINCT FROM 2 OR list_count(point.coordinates) < 2
      THEN 'bad_shape'
    WHEN point.coordinates[1] NOT BETWEEN -180 AND 180
      OR point.coordinates[2] NOT BETWEEN -90 AND 90 THEN 'out_of_range'
    WHEN (NOT isnan(numbers[1]) AND abs(point.coordinates[1] - numbers[1]) > 1e-8)
      OR (NOT isnan(numbers[2]) AND abs(point.coordinates[2] - numbers[2]) > 1e-8) THEN 'mismatch'
    ELSE 'ok'
  END AS verdict,
  concat_ws(',',
    CASE WHEN id IS NULL THEN 'id' END,
    CASE WHEN place IS NULL THEN 'incident_info' END,
    CASE WHEN times[1] IS NULL THEN 'start_dt' END,
    CASE WHEN malformed[2] THEN 'modified_dt' END,
    CASE WHEN numbers[1] IS NULL THEN 'longitude' END,
    CASE WHEN numbers[2] IS NULL THEN 'latitude' END,
    CASE WHEN reports IS NULL THEN 'count' END,
    CASE WHEN verdict NOT IN ('ok', 'absent') THEN 'point' END,
    CASE WHEN malformed[3] THEN 'sys_created_at' END,
    CASE WHEN malformed[4] THEN 'sys_updated_at' END
  ) AS faulty_fields
FROM parsed

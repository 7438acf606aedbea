-- The relation `raw`, staged, with its cell and location key.
SELECT *, round(latitude * 1000) / 1000 AS latitude_bucket,
  round(longitude * 1000) / 1000 AS longitude_bucket,
  CASE WHEN isfinite(latitude) AND isfinite(longitude) THEN quadrant
    || '_' || regexp_replace(latitude_bucket::decimal(30, 3)::varchar, '\.?0*$', '')
    || '_' || regexp_replace(longitude_bucket::decimal(30, 3)::varchar, '\.?0*$', '')
  END AS location_key
FROM $staged

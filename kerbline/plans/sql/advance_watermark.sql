WITH higher AS (
  SELECT 'road_feed' AS source_name, max(source_updated_at) AS last_source_updated_at,
    timestamptz '2026-03-01 00:00:00+00' AS updated_at
  FROM bronze_incidents WHERE query_name = 'incremental'
  HAVING max(source_updated_at) > coalesce($resume_point + INTERVAL 5 MINUTE, '-infinity')
)
FROM higher UNION ALL FROM source_watermarks ANTI JOIN higher USING (source_name)

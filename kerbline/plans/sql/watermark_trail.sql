WITH marks AS (
  SELECT snapshot_id, snapshot_ts, (
    SELECT max(source_updated_at) FROM bronze_incidents b
    WHERE b.snapshot_id = r.snapshot_id AND r.query_name = 'incremental') AS mark
  FROM snapshot_runs r
), held AS (
  SELECT *,
    last_value(mark IGNORE NULLS) OVER (ORDER BY snapshot_ts, snapshot_id) AS watermark_after
  FROM marks
)
SELECT snapshot_id, lag(watermark_after) OVER turns AS watermark_before, watermark_after,
  (watermark_after < watermark_before) IS TRUE AS moved_back,
  (watermark_after > snapshot_ts) IS TRUE AS in_future,
  max(watermark_after) OVER turns AS high_watermark
FROM held WINDOW turns AS (ORDER BY snapshot_ts, snapshot_id)

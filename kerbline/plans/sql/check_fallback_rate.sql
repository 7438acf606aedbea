SELECT count(*) AS total_rows, count(*) FILTER (used_current_fallback) AS fallback_rows,
  fallback_rows / nullif(total_rows, 0) AS fallback_share,
  (fallback_share > 0.05) IS NOT TRUE AS passed
FROM $fact_snapshot_enriched

SELECT run_id, count(DISTINCT page_number) AS page_count, count(element_no) AS records,
  count(DISTINCT nullif(id, '')) AS distinct_incidents, max(source_updated_at) AS max_updated_at,
  count(*) FILTER (page_number = max_pages AND element_no >= page_size) > 0 AS hit_page_limit
FROM landed_runs LEFT JOIN $typed_page_records USING (run_id)
GROUP BY run_id

-- The pages that each run reads before its first empty one. A bad page has null elements.
WITH parsed AS (
  SELECT DISTINCT run_id, page_number, try_cast(body AS json) AS document
  FROM landed_pages JOIN landed_runs USING (run_id)
  WHERE page_number BETWEEN 1 AND max_pages
), opened AS (
  SELECT run_id, page_number,
    CASE
      WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
      WHEN json_type(document, '$.data') IN ('ARRAY', 'NULL')
        THEN json_extract(document, '$.data[*]')
    END AS elements
  FROM parsed
)
FROM opened p
WHERE NOT EXISTS (
  FROM opened e WHERE e.run_id = p.run_id AND e.page_number <= p.page_number AND len(e.elements) = 0
)

WITH pages AS $read_pages, elements AS (
  SELECT run_id, page_number, generate_subscripts(elements, 1)::int AS element_no,
    unnest(elements) AS e
  FROM pages WHERE run_id NOT IN (SELECT run_id FROM pages WHERE elements IS NULL)
)
SELECT run_id, page_number, element_no, e ->> 'id' AS incident_id, e ->> ':id' AS source_row_id,
  e ->> ':updated_at' AS updated_text, e::varchar AS record_json
FROM elements

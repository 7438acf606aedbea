WITH runs AS (
  SELECT run_id, command, do_load, do_merge, count(element_no) AS records,
    bool_or(faulty_fields <> '') AS has_invalid, max(source_updated_at) AS newest
  FROM landed_runs LEFT JOIN $typed_page_records USING (run_id)
  GROUP BY ALL
), judged AS (
  SELECT *, CASE
    WHEN do_merge AND NOT do_load THEN 'refused'
    WHEN run_id IN (SELECT run_id FROM $read_pages WHERE elements IS NULL)
      OR has_invalid OR (command = 'backfill' AND records = 0) THEN 'failed'
    WHEN records = 0 THEN 'empty'
    WHEN NOT do_load THEN 'landed'
    WHEN NOT do_merge THEN 'loaded'
    ELSE 'merged' END AS status
  FROM runs
)
SELECT run_id, status, if(status IN ('landed', 'loaded', 'merged'), records, 0) AS rows_written,
  if(status IN ('loaded', 'merged'), records, 0) AS rows_loaded,
  if(rows_written > 0 AND command = 'pull', newest, NULL) AS watermark_after
FROM judged

-- The non-blank lines of the landed files, and whether each is a good log row.
WITH lines AS (
  SELECT file_path, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
  FROM (SELECT file_path, string_split(body, chr(10)) AS parts FROM landed_files)
), documents AS (
  SELECT file_path, line_no, try_cast(line AS json) AS d
  FROM lines WHERE NOT regexp_full_match(line, '[\t-\r\x1c-\x1f\x85\pZ]*')
), members AS (
  SELECT file_path, line_no, m.key, m.type, m.value ->> '$' AS text FROM documents, json_each(d) m
), verdicts AS (
  SELECT file_path, line_no,
    bool_and(coalesce(CASE
      WHEN key IN ('snapshot_id', 'run_type', 'query_name', 'incident_id', 'incident_info',
        'description', 'quadrant', 'source_row_id', 'source_version')
        THEN type IN ('NULL', 'VARCHAR')
      WHEN key IN ('snapshot_ts', 'start_ts', 'modified_ts', 'source_created_at',
        'source_updated_at')
        THEN type = 'NULL' OR (try_cast(text AS timestamptz) IS NOT NULL AND regexp_full_match(
          trim(text), '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?'))
      WHEN key IN ('longitude', 'latitude') THEN type IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
      WHEN key = 'count' THEN type IN ('NULL', 'BIGINT', 'UBIGINT')
    END, false))
    AND count(*) FILTER (type <> 'NULL'
      AND key IN ('snapshot_id', 'snapshot_ts', 'run_type', 'query_name', 'incident_id')
    ) = 5 AS good
  FROM members GROUP BY ALL
)
SELECT file_path, line_no, d, coalesce(good, false) AS good
FROM documents LEFT JOIN verdicts USING (file_path, line_no)

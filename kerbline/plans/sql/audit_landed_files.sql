SELECT file_path,
  CASE WHEN count(line_no) = 0 THEN 'empty' WHEN bool_and(good) THEN 'accepted' ELSE 'refused' END
    AS verdict,
  count(line_no) AS line_count, count(*) FILTER (NOT good) AS bad_lines,
  min(line_no) FILTER (NOT good) AS first_bad_line
FROM landed_files LEFT JOIN $file_lines USING (file_path)
GROUP BY file_path

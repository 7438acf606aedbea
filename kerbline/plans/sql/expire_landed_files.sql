SELECT file_path,
  CASE
    WHEN NOT regexp_full_match(file_path, '(?s)raw/(incremental|backfill)/.*\.(jsonl|ndjson)')
      THEN 'ignored'
    WHEN modified_at < '2026-02-15 01:00:00+00' THEN 'expired'
    ELSE 'kept'
  END AS action,
  strlen(body) AS size_bytes
FROM landed_files

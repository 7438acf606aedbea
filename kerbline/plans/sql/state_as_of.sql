WITH logged AS (FROM bronze_incidents WHERE snapshot_ts <= '2026-01-15 12:00:00+00'),
known AS (WITH bronze_incidents AS (FROM logged) FROM $covering_versions)
SELECT incident_id, t.incident_info, t.description, t.valid_from, k.incident_info AS known_info,
  k.description AS known_description, k.valid_from AS known_valid_from,
  k.valid_from IS NULL OR k.incident_info IS DISTINCT FROM t.incident_info
    OR k.description IS DISTINCT FROM t.description AS restated
FROM $covering_versions t LEFT JOIN known k USING (incident_id)

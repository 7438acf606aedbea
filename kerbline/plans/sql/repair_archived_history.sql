WITH kept AS (
  SELECT * EXCLUDE (is_current) RENAME (valid_to AS old_valid_to)
  FROM archived_history WHERE valid_from IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY incident_id, valid_from
    ORDER BY valid_to DESC NULLS FIRST, incident_info DESC NULLS LAST, description DESC NULLS LAST
  ) = 1
)
SELECT incident_id, incident_info, description, valid_from,
  lead(valid_from) OVER (PARTITION BY incident_id ORDER BY valid_from) AS valid_to,
  valid_to IS NULL AS is_current, old_valid_to,
  CASE
    WHEN coalesce(old_valid_to, 'infinity') > coalesce(valid_to, 'infinity') THEN 'overlap'
    WHEN coalesce(old_valid_to, 'infinity') < coalesce(valid_to, 'infinity') THEN 'gap'
    ELSE 'none'
  END AS defect
FROM kept

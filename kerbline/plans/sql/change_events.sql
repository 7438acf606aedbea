SELECT incident_id, incident_info, description, source_updated_at AS valid_from
FROM $dedup_versions
WINDOW versions AS (PARTITION BY incident_id ORDER BY source_updated_at)
QUALIFY lag(incident_info || description) OVER versions IS NULL
  OR lag(incident_info) OVER versions <> incident_info
  OR lag(description) OVER versions <> description

-- The relation `facts`, enriched. Periods are contiguous, so the last to begin is the valid one.
SELECT snapshot_id, f.incident_id, snapshot_ts, location_key, run_type, query_name,
  valid_from IS NULL AS used_current_fallback,
  ifnull(h.incident_info, d.incident_info) AS incident_info_asof,
  ifnull(h.description, d.description) AS description_asof, valid_from, valid_to
FROM facts f
ASOF LEFT JOIN $dim_incident_history h
  ON f.incident_id = h.incident_id AND snapshot_ts >= valid_from
LEFT JOIN $dim_incident d ON d.incident_id = f.incident_id

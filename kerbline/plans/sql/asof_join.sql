SELECT f.snapshot_id, f.incident_id, f.snapshot_ts, h.* EXCLUDE (incident_id, is_current)
FROM $fact_incident_snapshot f
ASOF LEFT JOIN $dim_incident_history h
  ON f.incident_id = h.incident_id AND f.snapshot_ts >= h.valid_from

SELECT *, lead(valid_from) OVER (PARTITION BY incident_id ORDER BY valid_from) AS valid_to,
  valid_to IS NULL AS is_current
FROM $change_events

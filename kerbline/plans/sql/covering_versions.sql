FROM $dim_incident_history
WHERE valid_from <= '2026-01-15 12:00:00+00'
  AND coalesce(valid_to, 'infinity') > '2026-01-15 12:00:00+00'

SELECT snapshot_ts::date AS snapshot_day, run_type, count(DISTINCT incident_id) AS incidents,
  count(DISTINCT incident_id)
    FILTER (c.incident_id IS NOT NULL AND description_asof IS DISTINCT FROM description)
    AS reworded,
  count(DISTINCT incident_id) FILTER (e.location_key <> c.location_key) AS moved,
  count(DISTINCT incident_id) FILTER (c.incident_id IS NULL) AS not_current
FROM $fact_snapshot_enriched e LEFT JOIN $location_key_current c USING (incident_id)
GROUP BY ALL

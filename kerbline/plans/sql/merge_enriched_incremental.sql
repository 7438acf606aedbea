WITH early AS $early_log,
first_build AS (WITH bronze_incidents AS (FROM early) FROM $keyed_facts_enriched),
recomputed AS (
  FROM $keyed_facts_enriched WHERE snapshot_ts >= (
    SELECT coalesce(max(snapshot_ts) - INTERVAL 2 DAY, '-infinity') FROM first_build)
)
FROM recomputed UNION ALL FROM first_build ANTI JOIN recomputed USING (snapshot_id, incident_id)

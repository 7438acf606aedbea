WITH early AS $early_log,
first_build AS (WITH bronze_incidents AS (FROM early) FROM $keyed_facts)
FROM $keyed_facts WHERE snapshot_ts >= (
  SELECT coalesce(max(snapshot_ts) - INTERVAL 2 DAY, '-infinity') FROM first_build
)

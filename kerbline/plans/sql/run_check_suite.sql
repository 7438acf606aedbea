WITH history AS $dim_incident_history,
fresh AS (FROM $check_freshness WHERE checked_at = '2026-03-01 12:00:00+00'),
results(model, check_name, subject, violations) AS (
  SELECT model, 'not_null', column_name, null_rows FROM $check_not_null
  UNION ALL SELECT model, 'unique', column_name, count(repeated_value)
  FROM (VALUES ('silver_incidents', 'incident_id'), ('dim_incident', 'incident_id'),
    ('dim_location', 'location_key'), ('run_log', 'snapshot_id')) c(model, column_name)
  LEFT JOIN $check_unique_values USING (model, column_name) GROUP BY ALL
  UNION ALL SELECT model, 'unique_combination', '', count(row_count)
  FROM (VALUES ('fact_snapshot_enriched'), ('dim_incident_history')) c(model)
  LEFT JOIN $check_unique_grain USING (model) GROUP BY ALL
  UNION ALL SELECT 'dim_location', 'accepted_values', 'quadrant', count(*)
  FROM $check_accepted_quadrants
  UNION ALL SELECT model, 'relationships', column_name, coalesce(sum(child_rows), 0)
  FROM (VALUES ('fact_incident', 'incident_id'), ('fact_incident_snapshot', 'incident_id'),
    ('fact_incident_snapshot', 'location_key')) c(model, column_name)
  LEFT JOIN $check_relationships USING (model, column_name) GROUP BY ALL
  UNION ALL SELECT 'dim_incident_history', 'one_current', '', count(*)
  FROM (WITH archived_history AS (FROM history) FROM $check_one_current_version)
  UNION ALL SELECT 'dim_incident_history', 'validity_window', '', count(*)
  FROM history WHERE valid_to <= valid_from
  UNION ALL SELECT 'fact_snapshot_enriched', 'asof_attributes', '', count(*)
  FROM $check_asof_attributes
  UNION ALL SELECT 'fact_snapshot_enriched', 'fallback_rate', '', if(passed, 0, 1)
  FROM $check_fallback_rate
  UNION ALL SELECT 'fact_incident_snapshot', 'freshness', '', if(freshness_passed, 0, 1) FROM fresh
  UNION ALL SELECT 'fact_incident_snapshot', 'latest_day_volume', '',
    if(latest_day_volume_passed, 0, 1) FROM fresh
  UNION ALL SELECT 'run_log', 'recent_runs', '', if(recent_runs_passed, 0, 1) FROM fresh
)
SELECT model, check_name, subject, violations::bigint AS violations, violations = 0 AS passed
FROM results

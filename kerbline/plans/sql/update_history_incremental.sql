WITH early AS $early_log,
earlier AS (WITH bronze_incidents AS (FROM early) FROM $dim_incident_history),
later AS $dim_incident_history
SELECT *, 'added' AS change_type FROM later ANTI JOIN earlier USING (incident_id, valid_from)
UNION ALL
SELECT *, 'removed' FROM earlier ANTI JOIN later USING (incident_id, valid_from)
UNION ALL
SELECT *, 'changed'
FROM (FROM later EXCEPT FROM earlier) SEMI JOIN earlier USING (incident_id, valid_from)

SELECT *, count(*) OVER (PARTITION BY snapshot_id, incident_id) AS rows_seen
FROM bronze_incidents
QUALIFY row_number() OVER (
  PARTITION BY snapshot_id, incident_id
  ORDER BY source_updated_at DESC NULLS LAST, snapshot_ts DESC,
    source_version DESC NULLS LAST, source_row_id DESC NULLS LAST,
    quadrant DESC, longitude DESC, latitude DESC, incident_info DESC, description DESC,
    start_ts DESC, modified_ts DESC, "count" DESC, source_created_at DESC
) = 1

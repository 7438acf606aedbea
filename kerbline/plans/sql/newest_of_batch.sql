FROM $as_current_rows
QUALIFY row_number() OVER (
  PARTITION BY incident_id
  ORDER BY source_updated_at DESC NULLS LAST, last_snapshot_ts DESC,
    source_version DESC NULLS LAST, source_row_id DESC NULLS LAST, last_snapshot_id DESC,
    quadrant DESC, longitude DESC, latitude DESC, incident_info DESC, description DESC,
    start_ts DESC, modified_ts DESC, "count" DESC, source_created_at DESC
) = 1

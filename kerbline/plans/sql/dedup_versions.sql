FROM $stage_bronze WHERE source_updated_at IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY incident_id, source_updated_at
  ORDER BY snapshot_ts DESC, snapshot_id DESC,
    source_row_id DESC NULLS LAST, source_version DESC NULLS LAST,
    incident_info DESC, description DESC, start_ts DESC, modified_ts DESC,
    quadrant DESC, longitude DESC, latitude DESC, "count" DESC, source_created_at DESC
) = 1

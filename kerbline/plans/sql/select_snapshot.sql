WITH batch AS $latest_snapshot_rows FROM $as_current_rows

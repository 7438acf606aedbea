WITH batch AS $latest_snapshot_rows FROM $batch_merged

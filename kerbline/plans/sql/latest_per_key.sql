WITH batch AS $latest_snapshot_rows FROM $newest_of_batch

WITH batch AS $pulled_rows FROM $batch_merged

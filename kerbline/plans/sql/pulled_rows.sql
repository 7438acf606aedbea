WITH taken AS (FROM $stamped_records WHERE source_updated_at >= $resume_point)
FROM $sound_batch

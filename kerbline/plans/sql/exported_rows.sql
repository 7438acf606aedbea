WITH taken AS (FROM $stamped_records WHERE source_updated_at >= '2026-02-15 00:00:00+00')
FROM $sound_batch

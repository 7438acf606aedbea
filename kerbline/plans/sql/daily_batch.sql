-- The log rows that the daily run adds.
WITH taken AS (FROM $stamped_records WHERE source_updated_at >= '2026-02-27 23:55:00+00')
FROM $sound_batch

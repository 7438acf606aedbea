SELECT *, timestamptz '2026-03-01 00:00:00+00' AS loaded_at FROM $stream_current_state

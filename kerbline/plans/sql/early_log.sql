FROM bronze_incidents WHERE snapshot_ts < '2026-02-15 00:00:00+00'

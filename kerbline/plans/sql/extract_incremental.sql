FROM $records_by_update WHERE order_ts >= '2026-02-15 00:00:00+00'

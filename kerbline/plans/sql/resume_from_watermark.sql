FROM $records_by_update WHERE order_ts >= $resume_point

SELECT * EXCLUDE (faulty_fields) FROM $stamped_records WHERE faulty_fields = ''

SELECT record_no, verdict FROM $typed_records

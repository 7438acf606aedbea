SELECT record_no, id, faulty_fields FROM $typed_records WHERE faulty_fields <> ''

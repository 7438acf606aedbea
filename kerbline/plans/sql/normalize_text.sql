SELECT record_no, incident_info, quadrant FROM $typed_records

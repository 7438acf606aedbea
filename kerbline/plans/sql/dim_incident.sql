SELECT incident_id, incident_info, description FROM $stage_current

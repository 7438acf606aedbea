FROM $dim_incident_history

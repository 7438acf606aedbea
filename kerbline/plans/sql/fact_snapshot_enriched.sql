WITH facts AS $fact_incident_snapshot FROM $enriched

SELECT snapshot_id, incident_id FROM $fact_snapshot_enriched
WHERE (incident_info_asof || description_asof) IS NULL

FROM $fact_snapshot_enriched

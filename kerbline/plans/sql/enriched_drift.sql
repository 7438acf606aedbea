SELECT snapshot_id, incident_id,
  s.incident_info_asof IS DISTINCT FROM r.incident_info_asof
    OR s.description_asof IS DISTINCT FROM r.description_asof AS attributes_stale,
  s.valid_from IS DISTINCT FROM r.valid_from
    OR s.valid_to IS DISTINCT FROM r.valid_to AS period_stale,
  s.used_current_fallback <> r.used_current_fallback AS flag_stale
FROM $merge_enriched_incremental s JOIN $keyed_facts_enriched r USING (snapshot_id, incident_id)
WHERE attributes_stale OR period_stale OR flag_stale

WITH facts AS $keyed_facts
FROM $enriched

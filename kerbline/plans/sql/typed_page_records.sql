WITH source_records AS (
  SELECT run_id, page_number, element_no, e ->> 'id' AS id,
    e ->> 'incident_info' AS incident_info, e ->> 'description' AS description,
    e ->> 'start_dt' AS start_dt, e ->> 'modified_dt' AS modified_dt, e ->> 'quadrant' AS quadrant,
    e ->> 'longitude' AS longitude, e ->> 'latitude' AS latitude, e ->> 'count' AS "count",
    CASE WHEN (e ->> 'point') IS NOT NULL THEN {
      'type': e ->> '$.point.type', 'coordinates': try_cast(e -> '$.point.coordinates' AS double[])
    } END AS point,
    e ->> ':id' AS sys_id, e ->> ':version' AS sys_version,
    e ->> ':created_at' AS sys_created_at, e ->> ':updated_at' AS sys_updated_at
  FROM (SELECT *, record_json::json AS e FROM $page_elements)
)
FROM $typed_records

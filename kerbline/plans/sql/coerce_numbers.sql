SELECT record_no, longitude, latitude, "count",
  concat_ws(',',
    CASE WHEN longitude IS NULL THEN 'longitude' END,
    CASE WHEN latitude IS NULL THEN 'latitude' END,
    CASE WHEN "count" IS NULL THEN 'count' END
  ) AS bad_fields
FROM $typed_records

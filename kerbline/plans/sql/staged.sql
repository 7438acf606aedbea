-- The relation `raw` with its place trimmed and its quadrant upper-cased.
SELECT * REPLACE (
  regexp_replace(incident_info, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
    AS incident_info,
  upper(quadrant) AS quadrant)
FROM raw

WITH sightings AS (
  SELECT DISTINCT snapshot_id, turn, incident_id, source_updated_at AS updated
  FROM bronze_incidents JOIN $snapshot_turns USING (snapshot_id) WHERE updated IS NOT NULL
), judged AS (
  SELECT snapshot_id, turn = min(turn) OVER (PARTITION BY incident_id, updated) AS is_new,
    updated < max(updated) OVER (PARTITION BY incident_id ORDER BY turn
      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_late
  FROM sightings
), snapshots AS (
  SELECT snapshot_id, count(*) FILTER (source_updated_at IS NULL) AS undated_rows
  FROM bronze_incidents GROUP BY ALL
)
SELECT snapshot_id, count(is_new) AS versions, count(*) FILTER (is_new) AS new_versions,
  count(*) FILTER (is_new AND is_late) AS out_of_order_versions, undated_rows
FROM snapshots LEFT JOIN judged USING (snapshot_id) GROUP BY ALL

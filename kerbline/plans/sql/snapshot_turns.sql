SELECT snapshot_id, max(snapshot_ts) AS due, row_number() OVER (ORDER BY due, snapshot_id) AS turn
FROM bronze_incidents GROUP BY snapshot_id

SELECT snapshot_id, snapshot_ts FROM bronze_incidents
ORDER BY snapshot_ts DESC, snapshot_id DESC LIMIT 1

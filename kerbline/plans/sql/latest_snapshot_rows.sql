FROM bronze_incidents SEMI JOIN $latest_snapshot USING (snapshot_id)

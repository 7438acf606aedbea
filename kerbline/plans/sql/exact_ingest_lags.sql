SELECT strftime(source_updated_at, '%Y-%m') AS update_month, list(seconds ORDER BY seconds) AS lags
FROM (
  SELECT source_updated_at,
    (epoch_us(min(snapshot_ts)) - epoch_us(source_updated_at)) / 1e6 AS seconds
  FROM bronze_incidents WHERE source_updated_at IS NOT NULL GROUP BY incident_id, source_updated_at
)
GROUP BY ALL

SELECT max(last_source_updated_at) - INTERVAL 5 MINUTE
FROM source_watermarks WHERE source_name = 'road_feed'

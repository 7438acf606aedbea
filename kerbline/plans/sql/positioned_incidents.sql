FROM silver_incidents
WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90 AND latitude <> 0

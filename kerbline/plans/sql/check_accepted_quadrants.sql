SELECT quadrant, count(*) AS location_rows FROM $dim_location
WHERE quadrant NOT IN ('NW', 'NE', 'SW', 'SE') GROUP BY ALL

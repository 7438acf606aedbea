SELECT *, if(quadrant IN ('NW', 'NE', 'SW', 'SE'), quadrant, 'OTHER') AS area,
  strftime(start_ts, '%Y-%m') AS start_month
FROM $location_key_current

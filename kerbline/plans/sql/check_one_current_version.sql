SELECT incident_id, count(*) AS current_rows FROM archived_history
WHERE is_current GROUP BY ALL HAVING current_rows > 1

WITH batch AS (FROM bronze_incidents) FROM $newest_of_batch

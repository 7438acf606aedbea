WITH raw AS (FROM bronze_incidents) FROM $staged

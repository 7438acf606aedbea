WITH raw AS (FROM silver_incidents) FROM $keyed

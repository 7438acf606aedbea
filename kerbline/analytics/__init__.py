"""Read-only reports for incident dashboards and load monitoring."""

"""Generic DataFrame operators for feeds of changing records, with no incident-specific logic."""

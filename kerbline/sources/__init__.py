"""I/O for input tables, stored tables, scratch space, NDJSON files and response pages."""

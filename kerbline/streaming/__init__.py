"""Restartable Structured Streaming versions of the jobs.

No query uses an event-time watermark: backfills deliver rows months late, and those rows must
not be dropped.
"""

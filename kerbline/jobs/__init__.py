"""Batch jobs that write to a warehouse, invoked by a scheduler or the CLI."""

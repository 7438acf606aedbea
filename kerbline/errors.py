"""Non-retryable errors caused by the data or the request."""


class KerblineError(Exception):
    """Base class for all Kerbline errors."""


class RunRefused(KerblineError):
    """A run was given conflicting options."""


class RunFailed(KerblineError):
    """An ingestion run failed before modifying any table."""


class MissingWatermark(RunFailed):
    """A pull has neither an explicit lower bound nor a stored watermark."""


class InvalidRecords(RunFailed):
    """A run extracted at least one record that failed validation."""


class EmptyBackfill(RunFailed):
    """A backfill found no records for its month."""


class EmptyLog(KerblineError):
    """The latest snapshot was requested, but the log has no snapshots."""


class AmbiguousUpsert(KerblineError):
    """Multiple source rows match the same target row in an upsert."""

"""Entry points for recurring jobs, which any scheduler can call with the scheduled run time."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame

from kerbline.clock import to_utc
from kerbline.errors import KerblineError
from kerbline.jobs.catch_up import catch_up
from kerbline.jobs.ingest import RunSummary, backfill, pull
from kerbline.jobs.refresh import CheckResult
from kerbline.jobs.warehouse import Warehouse
from kerbline.models.extracts import OVERLAP

logger = logging.getLogger(__name__)

MAX_RETRIES = 3

Result = TypeVar("Result")


@dataclass(frozen=True)
class JobSummary:
    """Ingestion and check results. If no rows were loaded, no build runs and `checks` is None."""

    ingestion: RunSummary
    checks: CheckResult | None


def get_daily_window_start(scheduled_at: datetime) -> datetime:
    """Return the daily pull's lower bound: one day back, extended to overlap the previous run."""
    return to_utc(scheduled_at) - timedelta(days=1) - OVERLAP


def get_previous_month(scheduled_at: datetime) -> str:
    """Return the month before `scheduled_at` as yyyy-MM, for the monthly backfill."""
    scheduled_utc = to_utc(scheduled_at)
    return f"{scheduled_utc - timedelta(days=scheduled_utc.day):%Y-%m}"


def with_retries(
    operation: Callable[[], Result], max_retries: int = MAX_RETRIES
) -> Result:
    """Call `operation`, retrying up to `max_retries` times on failure.

    Errors caused by the data or the request (`KerblineError`) are raised without a retry.
    """
    for attempt in range(1, max_retries + 1):
        try:
            return operation()
        except KerblineError:
            raise
        except Exception as error:
            logger.warning("Attempt %d failed and is retried: %r", attempt, error)
    return operation()


def run_daily_job(
    warehouse: Warehouse,
    records: DataFrame,
    scheduled_at: datetime,
    clock: Callable[[], datetime] = to_utc,
) -> JobSummary:
    """Pull changes from the day before `scheduled_at`, then update and check the marts."""
    ingest = partial(
        pull, warehouse, records, since=get_daily_window_start(scheduled_at)
    )
    return _ingest_and_refresh(warehouse, ingest, clock)


def run_monthly_job(
    warehouse: Warehouse,
    records: DataFrame,
    scheduled_at: datetime,
    clock: Callable[[], datetime] = to_utc,
) -> JobSummary:
    """Backfill the month before `scheduled_at`, then update and check the marts."""
    ingest = partial(backfill, warehouse, records, get_previous_month(scheduled_at))
    return _ingest_and_refresh(warehouse, ingest, clock)


def _ingest_and_refresh(
    warehouse: Warehouse,
    ingest: Callable[..., RunSummary],
    clock: Callable[[], datetime],
) -> JobSummary:
    summary = with_retries(lambda: ingest(started_at=clock(), note_attempt=True))
    if not summary.rows_loaded:
        logger.info("Nothing was loaded, so marts and checks are skipped.")
        return JobSummary(summary, None)
    checks = catch_up(warehouse, clock())
    logger.info("Job finished with %d failed checks: %s", len(checks.failures), summary)
    return JobSummary(summary, checks)

"""Ingestion queries that load source records into the bronze log, current table and marts."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.errors import RunFailed
from kerbline.jobs import bulk, drill, files, ingest, scheduled
from kerbline.jobs.warehouse import Warehouse
from kerbline.models import watermarks
from kerbline.models.extracts import Extract, PageLimit
from kerbline.models.records import is_valid, validate
from kerbline.models.snapshots import PULL, Snapshot
from kerbline.plans.calendar import (
    DAILY_RUN,
    EARLIER_MONTHLY_RUN,
    LAST_BUILD,
    LAST_MONTH,
    MONTHLY_RUN,
    RETRY_RUN,
    SWEEP_RUN,
)
from kerbline.sources.dataset import WATERMARKS, Dataset, Input
from kerbline.sources.filesystem import Folder
from kerbline.sources.values import create_local_df, compute_aggregates

logger = logging.getLogger(__name__)

_SWEPT_RUNS = schemas.schema_of(
    run_name=schemas.TEXT,
    rows_written=schemas.LONG,
    distinct_incidents=schemas.LONG,
    expired_rows=schemas.LONG,
    kept_rows=schemas.LONG,
)


@contextmanager
def _log_run_failure() -> Iterator[None]:
    """Log and suppress `RunFailed`. The tables are unchanged, so the query can still read them."""
    try:
        yield
    except RunFailed as exc:
        logger.error("The run failed: %s", exc)


def ingest_pull(
    spark: SparkSession, inputs: Input, now: datetime = DAILY_RUN
) -> DataFrame:
    """Pull all records changed since the stored watermark and return the current table."""
    data = Dataset.of(spark, inputs)
    warehouse = Warehouse.over(data)
    with _log_run_failure():
        ingest.pull(warehouse, data.records, started_at=now)
    return warehouse.current.read()


def ingest_backfill(
    spark: SparkSession, inputs: Input, now: datetime = MONTHLY_RUN
) -> DataFrame:
    """Backfill the previous month and return the current table."""
    data = Dataset.of(spark, inputs)
    warehouse = Warehouse.over(data)
    with _log_run_failure():
        ingest.backfill(
            warehouse, data.records, scheduled.get_previous_month(now), started_at=now
        )
    return warehouse.current.read()


def scheduled_daily_run(
    spark: SparkSession, inputs: Input, now: datetime = DAILY_RUN
) -> DataFrame:
    """Run the daily job and return the enriched fact table (empty if nothing was loaded)."""
    data = Dataset.of(spark, inputs)
    warehouse = Warehouse.over(data)
    with _log_run_failure():
        scheduled.run_daily_job(warehouse, data.records, now, clock=lambda: now)
    return warehouse.table("fact_snapshot_enriched").read()


def scheduled_monthly_run(spark: SparkSession, inputs: Input) -> DataFrame:
    """Run both first-of-month jobs and return the history table (empty if nothing was loaded).

    The daily job builds the marts. The monthly job then backfills the previous month and
    recomputes only the data affected by the backfilled rows.
    """
    data = Dataset.of(spark, inputs)
    warehouse = Warehouse.over(data)
    with _log_run_failure():
        scheduled.run_daily_job(
            warehouse, data.records, DAILY_RUN, clock=lambda: DAILY_RUN
        )
    with _log_run_failure():
        scheduled.run_monthly_job(
            warehouse, data.records, MONTHLY_RUN, clock=lambda: MONTHLY_RUN
        )
    return warehouse.table("dim_incident_history").read()


def ingest_retry_after_stop(spark: SparkSession, inputs: Input) -> DataFrame:
    """Interrupt a pull between append and merge, retry it, and return table metrics per stage."""
    data = Dataset.of(spark, inputs)
    return drill.simulate_interrupted_pull(
        Warehouse.over(data), data.records, DAILY_RUN, RETRY_RUN
    )


def pull_to_files(
    spark: SparkSession, inputs: Input, since: datetime = LAST_BUILD
) -> DataFrame:
    """Export records changed since `since` as NDJSON and read them back. No table is loaded."""
    data = Dataset.of(spark, inputs)
    warehouse = Warehouse.over(data)
    export_files = warehouse.landing("export")
    with _log_run_failure():
        options = {"out": export_files.path, "load": False, "merge": False}
        ingest.pull(
            warehouse, data.records, since=since, started_at=DAILY_RUN, **options
        )
    return export_files.read()


def sweep_pulled_files(
    spark: SparkSession, inputs: Input, now: datetime = SWEEP_RUN
) -> DataFrame:
    """Land a pull and two backfills, then report what the retention policy would delete.

    Each file's modification time is set to its run's start time. Returns the row and incident
    counts per run, along with the number of rows in expired and retained files.
    """
    data = Dataset.of(spark, inputs)
    warehouse = Warehouse.over(data)
    runs = {"pull": (DAILY_RUN, partial(ingest.pull, since=LAST_BUILD))}
    for start in (EARLIER_MONTHLY_RUN, MONTHLY_RUN):
        month = scheduled.get_previous_month(start)
        runs[month] = start, partial(ingest.backfill, month=month)
    summaries = {}
    for name, (start, run) in runs.items():
        with _log_run_failure():
            summary = run(
                warehouse, data.records, started_at=start, load=False, merge=False
            )
            if summary.rows_written:
                Folder(spark, summary.output_path).date_files(start)
                summaries[name] = summary

    actions = files.report_expired_files(
        spark, warehouse.landing_folders, now=now
    ).actions
    report = dict.fromkeys(runs, (0, 0, 0, 0))
    for name, summary in summaries.items():
        lines = spark.read.text(summary.output_path).select("_metadata.file_path")
        by_action = (
            lines.groupBy("file_path")
            .count()
            .join(actions, "file_path")
            .groupBy("action")
        )
        row_counts = {"expired": 0, "kept": 0} | dict(by_action.sum("count").collect())
        report[name] = (
            summary.rows_written,
            summary.distinct_incidents,
            *row_counts.values(),
        )
    return create_local_df(
        spark, [(name, *row) for name, row in report.items()], _SWEPT_RUNS
    )


def backfill_month_range(
    spark: SparkSession, inputs: Input, first: str = "2025-08", last: str = LAST_MONTH
) -> DataFrame:
    """Backfill a range of months, each one atomically, and return the outcome per month."""
    data = Dataset.of(spark, inputs)
    return bulk.backfill_months(
        Warehouse.over(data), data.records, first, last, MONTHLY_RUN
    )


def append_bronze(
    spark: SparkSession, inputs: Input, now: datetime = DAILY_RUN
) -> DataFrame:
    """Append all valid source records to the bronze log as one snapshot and return the log."""
    data = Dataset.of(spark, inputs)
    log = Warehouse.over(data).log
    log.append(Snapshot.draw(PULL, now).stamp(validate(data.records).where(is_valid())))
    return log.read()


def extract_incremental(
    spark: SparkSession, inputs: Input, since: datetime = LAST_BUILD
) -> DataFrame:
    """Extract the raw records for an incremental pull with an explicit lower bound."""
    return Extract.updated_since(since).take(Dataset.of(spark, inputs).records)


def extract_backfill(
    spark: SparkSession, inputs: Input, month: str = "2025-12"
) -> DataFrame:
    """Extract the raw records for a backfill of the given month."""
    return Extract.started_in(month).take(Dataset.of(spark, inputs).records)


def extract_for_run_time(
    spark: SparkSession, inputs: Input, now: datetime = DAILY_RUN
) -> DataFrame:
    """Return the records that the daily and monthly jobs extract when scheduled at `now`."""
    records = Dataset.of(spark, inputs).records
    daily, monthly = (
        extract.take(records).select(
            F.lit(extract.kind.run_type).alias("run_type"),
            "record_no",
            "id",
            "order_ts",
        )
        for extract in (
            Extract.updated_since(scheduled.get_daily_window_start(now)),
            Extract.started_in(scheduled.get_previous_month(now)),
        )
    )
    return daily.union(monthly)


def capped_extract(
    spark: SparkSession, inputs: Input, limit: PageLimit = PageLimit()
) -> DataFrame:
    """Extract a pull since 2026-01-01 and the December 2025 backfill, each up to the page limit."""
    records = Dataset.of(spark, inputs).records
    pull_records = Extract.updated_since("2026-01-01").paginate(records, limit)
    return pull_records.union(Extract.started_in("2025-12").paginate(records, limit))


def resume_from_watermark(spark: SparkSession, inputs: Input) -> DataFrame:
    """Extract raw records from the stored watermark onward, or no rows if it is missing."""
    data = Dataset.of(spark, inputs)
    watermark = watermarks.get_watermark(data.table(WATERMARKS))
    records = Extract.resumed_from(watermark or DAILY_RUN).take(data.records)
    return records.where(F.lit(watermark is not None))


def advance_watermark(
    spark: SparkSession, inputs: Input, now: datetime = DAILY_RUN
) -> DataFrame:
    """Advance the watermark to the latest pulled update, never rewinding, and return its table."""
    data = Dataset.of(spark, inputs)
    table = Warehouse.over(data).watermarks
    pull_records = data.log.where(F.col("query_name") == PULL.query_name)
    max_updated_at = compute_aggregates(
        pull_records, time=F.max("source_updated_at")
    ).time
    return table.replace(
        watermarks.advance(table.read(), max_updated_at, now, allow_rewind=False)
    )

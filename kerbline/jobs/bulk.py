"""Bulk ingestion of many runs in one Spark job. Each run still succeeds or fails as a unit."""

import logging
from dataclasses import astuple
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.clock import month_range, to_utc
from kerbline.functions.times import utc_month
from kerbline.jobs.merge import merge_candidates
from kerbline.jobs.warehouse import Warehouse
from kerbline.models.current import reduce_merge_candidates
from kerbline.models.extracts import Extract
from kerbline.models.records import TYPED, is_valid, validate
from kerbline.models.snapshots import BACKFILL, PULL, Snapshot
from kerbline.sources.pages import RunPages
from kerbline.sources.scratch import Scratch, materialize
from kerbline.sources.values import create_local_df

logger = logging.getLogger(__name__)

_MONTH_SNAPSHOTS_SCHEMA = schemas.select_fields(
    schemas.SNAPSHOT_RUNS, "backfill_month", *schemas.SNAPSHOT_COLUMNS
)
_MONTH_REPORT_SCHEMA = schemas.schema_of(
    backfill_month=schemas.TEXT,
    status=schemas.TEXT,
    records=schemas.LONG,
    invalid_records=schemas.LONG,
    rows_loaded=schemas.LONG,
)


def backfill_months(
    warehouse: Warehouse,
    records: DataFrame,
    first_month: str,
    last_month: str,
    started_at: datetime | None = None,
) -> DataFrame:
    """Backfill every yyyy-MM month from `first_month` to `last_month` in one scan of the source.

    Each month whose records are all valid is loaded as a separate snapshot; the others are
    skipped. Returns one row per month, with its status: loaded, invalid or empty.
    """
    started_at = to_utc(started_at)
    months = month_range(first_month, last_month)
    with Scratch(warehouse.spark) as scratch:
        validated = validate(Extract.started_in(first_month, last_month).take(records))
        flattened = scratch.keep(
            _flatten(validated, utc_month("order_ts").alias("backfill_month"))
        )
        counts = dict.fromkeys(months, (0, 0)) | {
            row.backfill_month: (row.records, row.invalid_records)
            for row in _aggregate_run_stats(flattened, "backfill_month").collect()
        }
        statuses = {
            month: "invalid" if invalid else "loaded" if total else "empty"
            for month, (total, invalid) in counts.items()
        }
        # Offset snapshot timestamps by a microsecond per month so merge order is deterministic.
        snapshots = [
            (
                month,
                *astuple(
                    Snapshot.draw(BACKFILL, started_at + timedelta(microseconds=index))
                ),
            )
            for index, month in enumerate(months)
            if statuses[month] == "loaded"
        ]
        if snapshots:
            lineage = create_local_df(
                warehouse.spark, snapshots, _MONTH_SNAPSHOTS_SCHEMA
            )
            appended = warehouse.log.append(flattened.join(lineage, "backfill_month"))
            merge_candidates(warehouse, reduce_merge_candidates(appended), started_at)
    report = [
        (month, status, *counts[month], counts[month][0] if status == "loaded" else 0)
        for month, status in statuses.items()
    ]
    logger.info("Backfilled %s to %s: %s", first_month, last_month, statuses)
    return create_local_df(warehouse.spark, report, _MONTH_REPORT_SCHEMA)


def ingest_runs(
    warehouse: Warehouse,
    runs: DataFrame,
    pages: DataFrame,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Ingest runs from their landed response pages, following each run's load and merge flags.

    Returns one row per run. Its status is refused (merge without load), failed (a bad page, an
    invalid record or an empty backfill), empty, landed, loaded or merged. Only the last three
    write any records.
    """
    with Scratch(warehouse.spark) as scratch:
        run_pages = RunPages.read(runs, pages, scratch)
        bad_pages = warehouse.report("bad_pages", run_pages.bad)
        flattened = scratch.keep(_flatten(validate(run_pages.records()), "run_id"))
        outcomes = materialize(
            _build_run_outcomes(
                runs, _aggregate_run_stats(flattened, "run_id"), bad_pages
            )
        )

        to_write = flattened.join(outcomes.where(F.col("rows_written") > 0), "run_id")
        warehouse.landing("runs").append(to_write)
        warehouse.log.append(to_write.where(F.col("rows_loaded") > 0))
        to_merge = to_write.where(F.col("status") == "merged")
        merge_candidates(warehouse, reduce_merge_candidates(to_merge), loaded_at)
    return outcomes.select(
        "run_id", "status", "rows_written", "rows_loaded", "watermark_after"
    )


def _flatten(validated: DataFrame, run_key: Column | str) -> DataFrame:
    return validated.select(run_key, is_valid().alias("is_valid"), f"{TYPED}.*")


def _aggregate_run_stats(df: DataFrame, run_key: str) -> DataFrame:
    return df.groupBy(run_key).agg(
        F.count("*").alias("records"),
        F.count_if(~F.col("is_valid")).alias("invalid_records"),
        F.max("source_updated_at").alias("newest"),
    )


def _build_run_outcomes(
    runs: DataFrame, run_stats: DataFrame, bad_pages: DataFrame
) -> DataFrame:
    """Build each run's summary and the snapshot columns to attach to its rows."""
    is_backfill = F.col("command") == "backfill"
    is_empty = F.isnull("records")
    has_failed = F.isnotnull("page_number") | (F.col("invalid_records") > 0)
    status = (
        F.when(F.col("do_merge") & ~F.col("do_load"), "refused")
        .when(has_failed | (is_backfill & is_empty), "failed")
        .when(is_empty, "empty")
        .when(~F.col("do_load"), "landed")
        .when(~F.col("do_merge"), "loaded")
        .otherwise("merged")
    )
    is_loaded = F.col("status").isin("loaded", "merged")
    is_written = is_loaded | (F.col("status") == "landed")
    return (
        runs.join(run_stats, "run_id", "left")
        .join(bad_pages, "run_id", "left")
        .withColumn("status", status)
        .select(
            "run_id",
            "status",
            F.when(is_written, F.col("records")).otherwise(0).alias("rows_written"),
            F.when(is_loaded, F.col("records")).otherwise(0).alias("rows_loaded"),
            F.when(is_written & (F.col("command") == "pull"), F.col("newest")).alias(
                "watermark_after"
            ),
            F.col("run_id").alias("snapshot_id"),
            F.col("started_at").alias("snapshot_ts"),
            F.when(is_backfill, BACKFILL.run_type)
            .otherwise(PULL.run_type)
            .alias("run_type"),
            F.when(is_backfill, BACKFILL.query_name)
            .otherwise(PULL.query_name)
            .alias("query_name"),
        )
    )

"""Queries that merge the log into the current table and reconcile the two."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics import reconcile
from kerbline.jobs import merge
from kerbline.jobs.warehouse import Warehouse
from kerbline.models import current, snapshots
from kerbline.plans.calendar import DAILY_RUN
from kerbline.sources.dataset import Dataset, Input


def latest_snapshot(spark: SparkSession, inputs: Input) -> DataFrame:
    """Return the id and timestamp of the log's latest snapshot, the default merge source."""
    return snapshots.get_latest_snapshot(
        Dataset.of(spark, inputs).log_source.read_newest()
    )


def select_snapshot(
    spark: SparkSession, inputs: Input, snapshot_id: str | None = None
) -> DataFrame:
    """Return all rows of a snapshot (the latest by default) in the current table's schema."""
    snapshot_rows = snapshots.get_snapshot_rows(
        Dataset.of(spark, inputs).log_source, snapshot_id
    )
    return current.to_merge_candidates(snapshot_rows)


def latest_per_key(
    spark: SparkSession, inputs: Input, snapshot_id: str | None = None
) -> DataFrame:
    """Deduplicate a snapshot (the latest by default) to one merge candidate per incident."""
    snapshot_rows = snapshots.get_snapshot_rows(
        Dataset.of(spark, inputs).log_source, snapshot_id
    )
    return current.get_latest_rows(snapshot_rows)


def latest_per_snapshot(spark: SparkSession, inputs: Input) -> DataFrame:
    """Deduplicate the log to its declared grain: the latest row per incident and snapshot."""
    return current.get_latest_per_snapshot(Dataset.of(spark, inputs).log)


def merge_latest_snapshot(
    spark: SparkSession,
    inputs: Input,
    snapshot_id: str | None = None,
    now: datetime = DAILY_RUN,
) -> DataFrame:
    """Merge a snapshot (the latest by default) and return the updated current table."""
    return merge.merge_single_snapshot(
        Warehouse.over(Dataset.of(spark, inputs)), snapshot_id, now
    )


def merge_pending_snapshots(
    spark: SparkSession, inputs: Input, now: datetime = DAILY_RUN
) -> DataFrame:
    """Merge all snapshots loaded since the last merge and return the updated current table."""
    return merge.merge_pending(Warehouse.over(Dataset.of(spark, inputs)), now)


def rebuild_current(
    spark: SparkSession, inputs: Input, now: datetime = DAILY_RUN
) -> DataFrame:
    """Rebuild the current table from the full log, for example to recover from data loss."""
    return merge.rebuild(Warehouse.over(Dataset.of(spark, inputs)), now)


def reconcile_current_with_log(spark: SparkSession, inputs: Input) -> DataFrame:
    """Report per-incident discrepancies between the current table and the log."""
    dataset = Dataset.of(spark, inputs)
    return reconcile.current_against_log(dataset.current, dataset.log)


def reconcile_source_with_current(spark: SparkSession, inputs: Input) -> DataFrame:
    """Report per-incident discrepancies between the source and the current table."""
    dataset = Dataset.of(spark, inputs)
    return reconcile.source_against_current(dataset.records, dataset.current)

"""Jobs that merge the snapshot log into the current table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.clock import to_utc
from kerbline.functions.times import utc_day
from kerbline.jobs.warehouse import Warehouse
from kerbline.models import current
from kerbline.models.snapshots import prune_to_snapshot_range, get_snapshot_rows
from kerbline.operators.upsert import upsert, select_rows_to_upsert
from kerbline.sources.scratch import Scratch
from kerbline.sources.values import compute_aggregates


def merge_candidates(
    warehouse: Warehouse,
    candidates: DataFrame,
    loaded_at: datetime | None = None,
    guard: Column | None = None,
    token: str = "",
) -> None:
    """Upsert the candidates that are new or satisfy `guard` (default: `current.is_update`).

    The table is partitioned by each row's last load date, and only partitions that gain or lose
    a row are rewritten. Incidents are updated for a few weeks at most, so the amount of data
    rewritten stays constant as the table grows.
    """
    table = warehouse.current
    loaded_at = to_utc(loaded_at)
    incoming = candidates.withColumn("loaded_at", F.lit(loaded_at))
    if not table.exists():
        table.replace(incoming, token, one_day=True)
        return
    guard = current.is_update() if guard is None else guard
    with Scratch(warehouse.spark) as scratch:
        updates = scratch.keep(
            select_rows_to_upsert(
                table.read(), incoming, current.KEY, guard, report=["loaded_at"]
            )
        )
        previous_load_days = compute_aggregates(
            updates, days=F.collect_set(utc_day("replaced_loaded_at"))
        ).days
        affected_days = {*previous_load_days, loaded_at.date()}
        table.replace_days(
            upsert(table.read_days(affected_days), updates, current.KEY),
            affected_days,
            token,
        )


def merge_single_snapshot(
    warehouse: Warehouse,
    snapshot_id: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Merge one snapshot (default: the latest) and return the updated current table.

    Raises `EmptyLog` if there is no latest snapshot.
    """
    snapshot_rows = get_snapshot_rows(warehouse.log, snapshot_id)
    merge_candidates(warehouse, current.get_latest_rows(snapshot_rows), loaded_at)
    return warehouse.current.read()


def merge_pending(warehouse: Warehouse, loaded_at: datetime | None = None) -> DataFrame:
    """Merge all snapshots newer than the latest one in the current table, and return the table.

    The result is the same as merging them sequentially, but the table is written once, so an
    interrupted run leaves all of them pending.
    """
    last_merged_ts = compute_aggregates(
        warehouse.current.read(), time=F.max("last_snapshot_ts")
    ).time
    new_rows = warehouse.log.read_since(last_merged_ts)
    if last_merged_ts is not None:
        new_rows = new_rows.where(F.col("snapshot_ts") > last_merged_ts)
    with Scratch(warehouse.spark) as scratch:
        pending = scratch.keep(
            new_rows.groupBy("snapshot_id").agg(F.max("snapshot_ts").alias("due"))
        )
        pending_rows = prune_to_snapshot_range(warehouse.log, pending).join(
            pending, "snapshot_id"
        )
        merge_candidates(
            warehouse,
            current.reduce_merge_candidates(pending_rows, merged_by="due"),
            loaded_at,
        )
    return warehouse.current.read()


def rebuild(warehouse: Warehouse, loaded_at: datetime | None = None) -> DataFrame:
    """Rebuild the current table from the full log and return the stored result."""
    latest_rows = current.get_latest_rows(warehouse.log.read())
    current_rows = latest_rows.withColumn("loaded_at", F.lit(to_utc(loaded_at)))
    return warehouse.current.replace(current_rows, one_day=True)

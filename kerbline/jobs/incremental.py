"""Incremental updates for day-partitioned marts. Only affected partitions are rewritten."""

from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.clock import midnight, to_utc
from kerbline.errors import AmbiguousUpsert
from kerbline.functions.times import utc_day
from kerbline.models import history, marts
from kerbline.models.marts import LOOKBACK, StarSchema
from kerbline.models.snapshots import prune_to_snapshot_range
from kerbline.operators import changes
from kerbline.operators.upsert import upsert
from kerbline.sources.scratch import Scratch
from kerbline.sources.snapshot_log import Log
from kerbline.sources.tables import Table
from kerbline.sources.values import compute_aggregates

# Returns all rows at or after a timestamp. The result may also include earlier rows.
RowsSince = Callable[[datetime], DataFrame]


class LookbackBatch(NamedTuple):
    """The keyed `facts` that an upsert recomputes, and all `log_rows` of their snapshots."""

    facts: DataFrame
    log_rows: DataFrame


def upsert_by_day(
    table: Table, updates: DataFrame, keys: Sequence[str], since: datetime | None = None
) -> None:
    """Upsert `updates` into `table` on `keys`, rewriting only the affected day partitions.

    Raises `AmbiguousUpsert` before writing if multiple source rows match one target row. The
    target scan is limited to the first key's value range in `updates` and to partition times at
    or after `since`, so list the most selective key first.
    """
    with Scratch(table.spark) as scratch:
        updates = scratch.keep(updates)
        days = F.collect_set(utc_day(table.layout.day_of))
        source_stats = compute_aggregates(
            updates, low=F.min(keys[0]), high=F.max(keys[0]), days=days
        )
        if not source_stats.days:
            return
        in_range = table.read_since(since).where(
            F.col(keys[0]).between(source_stats.low, source_stats.high)
        )
        target_keys = in_range.select(*keys, table.layout.day_of).distinct()
        source_counts = updates.groupBy(*keys).agg(F.count("*").alias("_offers"))
        match_stats = compute_aggregates(
            target_keys.join(source_counts, list(keys)),
            offers=F.max("_offers"),
            days=days,
        )
        if match_stats.days and match_stats.offers > 1:
            raise AmbiguousUpsert(
                f"Up to {match_stats.offers} rows match one row of {table.path}."
            )
        affected_days = {*source_stats.days, *match_stats.days}
        table.replace_days(
            upsert(table.read_days(affected_days), updates, keys), affected_days
        )


def get_lookback_start(
    enriched: DataFrame, lookback: timedelta = LOOKBACK
) -> datetime | None:
    """Return the latest snapshot time minus `lookback`, or None if `enriched` is empty."""
    latest_ts = compute_aggregates(enriched, time=F.max("snapshot_ts")).time
    return None if latest_ts is None else latest_ts - lookback


def get_lookback_batch(log: Log, since: datetime | None) -> LookbackBatch:
    """Build one fact per snapshot and incident from `since` onward, or for the full log if None."""
    if since is None:
        return LookbackBatch(marts.build_keyed_snapshot_fact(log.read()), log.read())
    log_rows = prune_to_snapshot_range(log, log.read_since(since))
    return LookbackBatch(
        marts.build_keyed_snapshot_fact(log_rows).where(F.col("snapshot_ts") >= since),
        log_rows,
    )


def update_enriched(
    table: Table, star: StarSchema, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Upsert one fact per snapshot and incident in the lookback window, and return the table.

    The window starts `lookback` before the latest stored fact; an empty table gets a full load.
    Older rows keep their attributes even if late-arriving versions have changed the history.
    Use `analytics.reconcile.find_stale_facts` to detect those rows.
    """
    since = (
        get_lookback_start(table.read_newest(), lookback) if table.exists() else None
    )
    facts, log_rows = get_lookback_batch(star.log, since)
    if since is None:
        return table.replace(star.enriched(facts))
    # A stored fact takes its timestamp from one of its snapshot's rows, so this bounds the scan.
    earliest_ts = compute_aggregates(log_rows, time=F.min("snapshot_ts")).time
    with Scratch(table.spark) as scratch:
        enriched = _enrich_incremental_batch(
            scratch.keep(facts), log_rows, star, scratch
        )
        upsert_by_day(table, enriched, ["snapshot_id", "incident_id"], earliest_ts)
    return table.read()


def reenrich(
    table: Table,
    star: StarSchema,
    days: Collection[date] = (),
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Re-enrich all facts in the lookback window and in `days`, and return the table.

    Duplicates are retained, and an empty table gets a full load. Other rows are unchanged, and
    other partitions are not rewritten.
    """
    since = get_lookback_start(table.read_newest(), lookback)
    if since is None:
        return table.replace(
            star.enriched(marts.build_snapshot_fact(star.bronze_incidents))
        )
    if since.date() in days:
        since = midnight(since.date())
    log_rows = star.log.read_since(since)
    if earlier_days := [day for day in days if day < since.date()]:
        log_rows = log_rows.union(star.log.read_days(earlier_days))
    timestamps = log_rows.select("snapshot_ts").union(
        table.read_since(since).select("snapshot_ts")
    )
    affected_days = compute_aggregates(
        timestamps, days=F.collect_set(utc_day("snapshot_ts"))
    ).days
    boundary_partition = table.read_days({since.date()}.intersection(affected_days))
    with Scratch(table.spark) as scratch:
        enriched = _enrich_incremental_batch(
            marts.build_snapshot_fact(log_rows), log_rows, star, scratch
        )
        table.replace_days(
            enriched.union(boundary_partition.where(F.col("snapshot_ts") < since)),
            affected_days,
        )
    return table.read()


def update_run_log(
    table: Table, log: Log, arrivals: DataFrame, built_at: datetime | None
) -> None:
    """Recompute and upsert the run summaries of the snapshots that have rows in `arrivals`."""
    built_at = to_utc(built_at)
    summaries = marts.summarize_runs(prune_to_snapshot_range(log, arrivals), built_at)
    stored = table.read().withColumn("loaded_at", F.lit(built_at))
    table.replace(upsert(stored, summaries, ["snapshot_id"]))


def recompute_periods(
    table: Table,
    build_periods: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    time_col: str,
    read_since: RowsSince,
    arrivals: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Apply new source rows (`arrivals`) to a table of periods, and return the diff.

    The updated table equals `build_periods` run on all source rows. It is partitioned by period
    start. Only keys in `arrivals` are recomputed, each from the last period that started before
    its earliest new row. The diff is readable for the lifetime of `scratch`. The operation is
    idempotent: a rerun returns an empty diff.
    """
    start_col = table.layout.day_of
    recompute_points = changes.find_recompute_points(
        arrivals, time_col, table.read(), start_col, keys, scratch
    )
    earliest_ts = (
        compute_aggregates(recompute_points, time=F.min(changes.RECOMPUTE_FROM)).time
        or to_utc()
    )
    source_rows = read_since(earliest_ts).where(F.col(time_col) >= earliest_ts)
    affected_rows = changes.filter_from_recompute_points(
        source_rows, time_col, recompute_points, keys
    )
    stored_periods = changes.filter_from_recompute_points(
        table.read_since(earliest_ts), start_col, recompute_points, keys
    )
    diff = scratch.keep(
        changes.compute_diff(
            stored_periods,
            build_periods(scratch.keep(affected_rows)),
            [*keys, start_col],
        )
    )
    if affected_days := compute_aggregates(
        diff, days=F.collect_set(utc_day(start_col))
    ).days:
        updated = changes.apply_diff(
            table.read_days(affected_days), diff, [*keys, start_col]
        )
        table.replace_days(updated, affected_days)
    return diff


def update_history(
    table: Table, log: DataFrame | RowsSince, arrivals: DataFrame, scratch: Scratch
) -> DataFrame:
    """Apply the new rows in `log` (`arrivals`) to a history table, and return the diff.

    For a stored log, pass a function that reads the rows updated since a given timestamp.
    """

    def read_since(since: datetime) -> DataFrame:
        return (log(since) if callable(log) else log).select(*history.SOURCE_COLUMNS)

    arrivals = history.drop_undated(arrivals)
    return recompute_periods(
        table,
        history.build_history,
        history.KEY,
        history.UPDATED_AT,
        read_since,
        arrivals,
        scratch,
    )


def _enrich_incremental_batch(
    facts: DataFrame, log_rows: DataFrame, star: StarSchema, scratch: Scratch
) -> DataFrame:
    dimensions = star.dim_incident_history, star.dim_incident
    return marts.enrich_batch(
        facts, *dimensions, scratch, marts.find_hot_incidents(log_rows)
    )

"""Streaming metrics over the log: run health, hourly counts and incident bursts by location."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.geo import QUADRANTS, area, has_location_key_fields
from kerbline.functions.times import epoch_hour, hour_start
from kerbline.jobs.incremental import recompute_periods
from kerbline.jobs.warehouse import Warehouse
from kerbline.models.staging import filter_located
from kerbline.operators.intervals import bursts
from kerbline.operators.upsert import upsert
from kerbline.schemas import INSTANT, LONG, TEXT, schema_of
from kerbline.sources.scratch import Scratch
from kerbline.sources.tables import TableLayout, Table
from kerbline.streaming.batches import (
    insert_if_absent,
    get_day_partitions,
    start_foreach_batch,
)

BURST_GAP = timedelta(hours=2)
MIN_BURST_INCIDENTS = 2

_RUN_HEALTH_LAYOUT = TableLayout(
    schema_of(
        snapshot_id=TEXT,
        rows_loaded=LONG,
        undated_rows=LONG,
        unlocated_rows=LONG,
        odd_quadrant_rows=LONG,
        max_source_updated_at=INSTANT,
    )
)
_HOURLY_COUNTS_LAYOUT = TableLayout(
    schema_of(area=TEXT, hour_start=INSTANT, incidents=LONG), "hour_start"
)
_HOURLY_INCIDENTS_LAYOUT = TableLayout(
    schema_of(area=TEXT, hour_start=INSTANT, incident_id=TEXT), day_of="hour_start"
)
_BURSTS_LAYOUT = TableLayout(
    schema_of(
        location_key=TEXT, first_start=INSTANT, last_start=INSTANT, incidents=LONG
    ),
    day_of="first_start",
    cluster_by=("location_key",),
)
_LOCATED_STARTS_LAYOUT = TableLayout(
    schema_of(location_key=TEXT, start_ts=INSTANT, incident_id=TEXT), day_of="start_ts"
)


def run_health(warehouse: Warehouse) -> Table:
    """Return the output table of `monitor_runs`."""
    return warehouse.table("run_health", _RUN_HEALTH_LAYOUT)


def monitor_runs(
    warehouse: Warehouse, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain row counts and data quality metrics by snapshot. State is one row per snapshot."""
    metrics_df = log.groupBy("snapshot_id").agg(
        F.count("*").alias("rows_loaded"),
        F.count_if(F.isnull("source_updated_at")).alias("undated_rows"),
        F.count_if(~has_location_key_fields().eqNullSafe(True)).alias("unlocated_rows"),
        F.count_if(~F.upper("quadrant").isin(*QUADRANTS)).alias("odd_quadrant_rows"),
        F.max("source_updated_at").alias("max_source_updated_at"),
    )

    def process_batch(updates_df: DataFrame, _: str) -> None:
        # A stateful batch must be evaluated exactly once, even on replay, to commit its state.
        with Scratch(warehouse.spark) as scratch:
            table = run_health(warehouse)
            table.replace(
                upsert(table.read(), scratch.keep(updates_df), ["snapshot_id"])
            )

    return start_foreach_batch(
        metrics_df,
        warehouse,
        "monitor_runs",
        process_batch,
        every,
        output_mode="update",
    )


def hourly_counts(warehouse: Warehouse) -> Table:
    """Return the output table of `count_hourly`."""
    return warehouse.table("hourly_counts", _HOURLY_COUNTS_LAYOUT)


def count_hourly(
    warehouse: Warehouse, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain an exact count of distinct incidents per area and start hour.

    Only an incident's first occurrence in an area and hour increments the count.
    """
    incidents_df = log.where(F.isnotnull("start_ts")).select(
        area().alias("area"),
        hour_start(epoch_hour("start_ts")).alias("hour_start"),
        "incident_id",
    )
    dedup_table = warehouse.table("hourly_sightings", _HOURLY_INCIDENTS_LAYOUT)
    counts_table = hourly_counts(warehouse)

    def process_batch(batch_df: DataFrame, token: str) -> None:
        inserted_df = insert_if_absent(dedup_table, batch_df, batch_df.columns, token)
        days = get_day_partitions(counts_table, inserted_df)
        counts_df = counts_table.read_days(days).union(
            inserted_df.select("area", "hour_start", F.lit(1))
        )
        totals_df = counts_df.groupBy("area", "hour_start").agg(
            F.sum("incidents").alias("incidents")
        )
        counts_table.replace_days(totals_df, days, token)

    return start_foreach_batch(
        incidents_df, warehouse, "count_hourly", process_batch, every
    )


def read_location_bursts(
    warehouse: Warehouse, min_incidents: int = MIN_BURST_INCIDENTS
) -> DataFrame:
    """Read the bursts detected by `track_bursts` that have at least `min_incidents` incidents."""
    return (
        warehouse.table("bursts", _BURSTS_LAYOUT)
        .read()
        .where(F.col("incidents") >= min_incidents)
    )


def track_bursts(
    warehouse: Warehouse,
    log: DataFrame,
    every: str | None = None,
    max_gap: timedelta = BURST_GAP,
) -> StreamingQuery:
    """Sessionize each location's incidents into bursts, with at most `max_gap` between starts.

    A late-arriving row can merge two bursts, so each location is recomputed starting from the
    burst that precedes its earliest new start time.
    """
    keys = ["location_key"]
    starts_df = filter_located(log.where(F.isnotnull("start_ts"))).select(
        *_LOCATED_STARTS_LAYOUT.schema.names
    )
    starts_table = warehouse.table("located_starts", _LOCATED_STARTS_LAYOUT)
    bursts_table = warehouse.table("bursts", _BURSTS_LAYOUT)

    def detect_bursts(df: DataFrame) -> DataFrame:
        return bursts(df, keys, "start_ts", "incident_id", max_gap).toDF(
            *_BURSTS_LAYOUT.schema.names
        )

    def process_batch(batch_df: DataFrame, token: str) -> None:
        inserted_df = insert_if_absent(starts_table, batch_df, batch_df.columns, token)
        if not bursts_table.exists():
            bursts_table.replace(detect_bursts(starts_table.read()))
            return
        with Scratch(warehouse.spark) as scratch:
            recompute_periods(
                bursts_table,
                detect_bursts,
                keys,
                "start_ts",
                starts_table.read_since,
                inserted_df,
                scratch,
            )

    return start_foreach_batch(
        starts_df, warehouse, "track_bursts", process_batch, every
    )

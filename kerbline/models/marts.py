"""The star schema: three dimensions, three fact tables and the run log."""

from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.clock import to_utc
from kerbline.functions.geo import cell_centre, cell_key, has_location_key_fields
from kerbline.models.current import LOCATION_COLUMNS, RECENCY_COLUMNS
from kerbline.models.history import KEY, TRACKED_COLUMNS, UPDATED_AT, build_history
from kerbline.models.staging import filter_located, stage, with_location
from kerbline.operators.as_of import as_of_join
from kerbline.operators.hot_keys import HotKeys
from kerbline.operators.ranking import first_per_key, descending_order
from kerbline.sources.scratch import Scratch
from kerbline.sources.snapshot_log import Log, as_log
from kerbline.sources.values import compute_aggregates

# The enriched fact is recomputed this far back from its latest row to pick up late versions.
LOOKBACK = timedelta(days=2)


def build_incident_dimension(current: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each incident's current place and description, plus any `extra_columns`."""
    return stage(current).select(*schemas.DIM_INCIDENT.names, *extra_columns)


def build_location_dimension(current: DataFrame, *group_columns: Column) -> DataFrame:
    """Return the distinct grid cells of current incidents, optionally per `group_columns`."""
    cells = current.where(has_location_key_fields()).select(
        F.upper("quadrant").alias("quadrant"),
        cell_centre("latitude").alias("latitude"),
        cell_centre("longitude").alias("longitude"),
        *group_columns,
    )
    location_key = cell_key(F.col("quadrant"), F.col("latitude"), F.col("longitude"))
    return cells.distinct().select(location_key.alias("location_key"), "*")


def build_incident_fact(current: DataFrame) -> DataFrame:
    """Build one fact row per incident. Incidents without a location get a null `location_key`."""
    return with_location(current).select(*schemas.FACT_INCIDENT.names)


def build_snapshot_fact(log: DataFrame) -> DataFrame:
    """Build one fact row per log row that has a location, including duplicates."""
    return filter_located(log).select(*schemas.FACT_SNAPSHOT.names)


def build_keyed_snapshot_fact(log: DataFrame) -> DataFrame:
    """Build facts for upsert from the latest row per snapshot and incident, if it has a location."""
    order = descending_order(*RECENCY_COLUMNS, *LOCATION_COLUMNS)
    return build_snapshot_fact(first_per_key(log, ["snapshot_id", *KEY], order))


def find_hot_incidents(log: DataFrame) -> HotKeys:
    """Find the log's hot incident keys, with slice boundaries for both history and enrichment."""
    return HotKeys.find(log, KEY, UPDATED_AT, "snapshot_ts")


def enrich(
    facts: DataFrame,
    history: DataFrame,
    incidents: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Enrich snapshot facts with the place and description valid at their snapshot time.

    Null attributes fall back to the current dimension `incidents`, but
    `used_current_fallback` is set only when no version matches.
    """
    dimensions = {
        "version": history.select(*KEY, *TRACKED_COLUMNS, "valid_from", "valid_to"),
        "today": incidents.select(*KEY, *TRACKED_COLUMNS),
    }
    facts = facts.select(*schemas.SNAPSHOT_COLUMNS, *KEY, "location_key")
    as_of_columns = {
        f"{name}_asof": F.coalesce(f"version.{name}", f"today.{name}")
        for name in TRACKED_COLUMNS
    }
    validity_columns = {
        name: F.col(f"version.{name}") for name in ("valid_from", "valid_to")
    }
    return (
        as_of_join(facts, KEY, "snapshot_ts", dimensions, hot_keys)
        .withColumns(
            {
                "used_current_fallback": F.isnull("version"),
                **as_of_columns,
                **validity_columns,
            }
        )
        .select(*schemas.FACT_ENRICHED.names)
    )


def enrich_batch(
    facts: DataFrame,
    history: DataFrame,
    incidents: DataFrame,
    scratch: Scratch,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Run `enrich` on a small batch of facts, using only recent versions of their incidents."""
    batch_keys = scratch.keep(
        facts.groupBy(*KEY).agg(F.min("snapshot_ts").alias("earliest"))
    )
    min_snapshot_ts = compute_aggregates(batch_keys, time=F.min("earliest")).time
    recent_history = history.where(
        F.isnull("valid_to") | (F.col("valid_to") > min_snapshot_ts)
    )
    if hot_keys is None:
        events = facts.select(*KEY, "snapshot_ts").union(
            recent_history.select(*KEY, "valid_from")
        )
        hot_keys = HotKeys.find(events, KEY, "snapshot_ts")
    versions, current = (
        df.join(batch_keys, KEY, "left_semi") for df in (recent_history, incidents)
    )
    return enrich(facts, versions, current, hot_keys)


def summarize_runs(log: DataFrame, built_at: datetime) -> DataFrame:
    """Summarize each snapshot: labels, row count, distinct incidents and update time range."""
    label_columns = schemas.SNAPSHOT_COLUMNS[1:]
    # max() on a string column requires a sort aggregate. Grouping by the labels first keeps the
    # pass over the log a hash aggregate and leaves only about one row per snapshot to sort.
    snapshot_stats = (
        log.groupBy(*schemas.SNAPSHOT_COLUMNS)
        .agg(
            F.count("*").alias("rows"),
            F.min(UPDATED_AT).alias("low"),
            F.max(UPDATED_AT).alias("high"),
        )
        .groupBy("snapshot_id")
        .agg(
            *(F.max(name).alias(name) for name in label_columns),
            F.sum("rows").alias("rows_loaded"),
            F.min("low").alias("min_source_updated_at"),
            F.max("high").alias("max_source_updated_at"),
        )
    )
    incident_counts = log.groupBy("snapshot_id").agg(
        F.count_distinct(*KEY).alias("distinct_incidents")
    )
    # A left join lets the optimizer eliminate it from queries that do not use this count.
    return (
        snapshot_stats.join(incident_counts, "snapshot_id", "left")
        .withColumn("loaded_at", F.lit(built_at))
        .select(*schemas.RUN_LOG.names)
    )


class StarSchema:
    """The two source tables and seven marts, exposed as attributes named after each table.

    Marts are built lazily on first access. Assign a materialized copy to a mart's attribute to
    make downstream marts and checks read that copy instead.
    """

    def __init__(
        self, log: DataFrame | Log, current: DataFrame, built_at: datetime | None = None
    ):
        self.log = as_log(log)
        self.silver_incidents = current
        self._built_at = to_utc(built_at)
        self._derived_enriched = None

    @cached_property
    def bronze_incidents(self) -> DataFrame:
        return self.log.read()

    @cached_property
    def hot_incidents(self) -> HotKeys:
        return find_hot_incidents(self.bronze_incidents)

    @cached_property
    def dim_incident(self) -> DataFrame:
        return build_incident_dimension(self.silver_incidents)

    @cached_property
    def dim_incident_history(self) -> DataFrame:
        return build_history(self.bronze_incidents, self.hot_incidents)

    @cached_property
    def dim_location(self) -> DataFrame:
        return build_location_dimension(self.silver_incidents)

    @cached_property
    def fact_incident(self) -> DataFrame:
        return build_incident_fact(self.silver_incidents)

    @cached_property
    def fact_incident_snapshot(self) -> DataFrame:
        return build_snapshot_fact(self.bronze_incidents)

    @cached_property
    def fact_snapshot_enriched(self) -> DataFrame:
        self._derived_enriched = self.enriched(self.fact_incident_snapshot)
        return self._derived_enriched

    @cached_property
    def run_log(self) -> DataFrame:
        return summarize_runs(self.bronze_incidents, self._built_at)

    def with_same_keys(self, mart: DataFrame) -> DataFrame:
        """Return the cheapest table with the same keys as `mart`. Enrichment is row-preserving."""
        return self.fact_incident_snapshot if mart is self._derived_enriched else mart

    def enriched(self, facts: DataFrame) -> DataFrame:
        """Enrich facts from this log with this schema's dimensions."""
        return enrich(
            facts, self.dim_incident_history, self.dim_incident, self.hot_incidents
        )

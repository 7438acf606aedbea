"""Version history queries: change detection, point-in-time lookups and incremental updates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.analytics import reconcile
from kerbline.clock import to_utc
from kerbline.jobs import incremental, refresh
from kerbline.jobs.warehouse import Warehouse
from kerbline.models import history
from kerbline.models.marts import StarSchema, build_keyed_snapshot_fact
from kerbline.models.staging import stage
from kerbline.operators.as_of import as_of_join
from kerbline.plans.calendar import LAST_BUILD
from kerbline.sources.dataset import Dataset, Input
from kerbline.sources.scratch import Scratch


def _logged_before(data: Dataset, cutoff: datetime) -> DataFrame:
    return data.log.where(F.col("snapshot_ts") < cutoff)


def dedup_versions(spark: SparkSession, inputs: Input) -> DataFrame:
    """Deduplicate staged rows by incident and update time across overlaps, retries and backfills."""
    return history.deduplicate_versions(stage(Dataset.of(spark, inputs).log))


def change_events(spark: SparkSession, inputs: Input) -> DataFrame:
    """Return each incident's first version and every change to its location text or description."""
    changes = history.detect_attribute_changes(Dataset.of(spark, inputs).log)
    return changes.select(
        *history.KEY, *history.TRACKED_COLUMNS, F.col(changes.time).alias("valid_from")
    )


def field_change_log(spark: SparkSession, inputs: Input) -> DataFrame:
    """Return the business fields that changed between consecutive versions of each incident."""
    return history.detect_field_changes(Dataset.of(spark, inputs).log)


def asof_join(spark: SparkSession, inputs: Input) -> DataFrame:
    """Join each snapshot fact to the version valid at its snapshot time, with no fallback."""
    data = Dataset.of(spark, inputs)
    star = StarSchema(data.log, data.current)
    facts = star.fact_incident_snapshot.select(
        "snapshot_id", "incident_id", "snapshot_ts"
    )
    versions = {"version": star.dim_incident_history.drop("is_current")}
    joined = as_of_join(facts, history.KEY, "snapshot_ts", versions, star.hot_incidents)
    return joined.select(*facts.columns, "version.*")


def state_as_of(
    spark: SparkSession, inputs: Input, as_of: datetime | str = "2026-01-15T12:00"
) -> DataFrame:
    """Return each incident's state at `as_of`, both as known today and as known at that time."""
    return history.get_state_as_of(Dataset.of(spark, inputs).log, to_utc(as_of))


def update_history_incremental(
    spark: SparkSession, inputs: Input, built_at: datetime = LAST_BUILD
) -> DataFrame:
    """Write the history as of `built_at`, apply all later log rows and return the changes."""
    data = Dataset.of(spark, inputs)
    table = Warehouse.over(data).table("dim_incident_history")
    table.replace(history.build_history(_logged_before(data, built_at)))
    log = data.log_source
    new_rows = data.log_source.read_since(built_at)
    return incremental.update_history(
        table, log.read_updated_since, new_rows, Scratch(spark)
    )


def lookback_slice(
    spark: SparkSession, inputs: Input, built_at: datetime = LAST_BUILD
) -> DataFrame:
    """Return the facts that the next enriched fact upsert recomputes after a `built_at` build."""
    data = Dataset.of(spark, inputs)
    since = incremental.get_lookback_start(
        build_keyed_snapshot_fact(_logged_before(data, built_at))
    )
    return incremental.get_lookback_batch(data.log_source, since).facts


def merge_enriched_incremental(
    spark: SparkSession, inputs: Input, built_at: datetime = LAST_BUILD
) -> DataFrame:
    """Write the enriched facts as of `built_at`, then upsert the lookback window and newer rows."""
    data = Dataset.of(spark, inputs)
    table = Warehouse.over(data).table(refresh.ENRICHED)
    incremental.update_enriched(
        table, StarSchema(_logged_before(data, built_at), data.current)
    )
    return incremental.update_enriched(table, StarSchema(data.log_source, data.current))


def enriched_drift(
    spark: SparkSession, inputs: Input, built_at: datetime = LAST_BUILD
) -> DataFrame:
    """Find enriched facts left stale by the incremental upsert, compared with a full rebuild."""
    data = Dataset.of(spark, inputs)
    rebuilt = StarSchema(data.log, data.current).enriched(
        build_keyed_snapshot_fact(data.log)
    )
    return reconcile.find_stale_facts(
        merge_enriched_incremental(spark, inputs, built_at), rebuilt
    )


def repair_archived_history(spark: SparkSession, inputs: Input) -> DataFrame:
    """Make the archived history's validity periods contiguous, flagging each gap and overlap."""
    data = Dataset.of(spark, inputs)
    return refresh.repair_history(Warehouse.over(data), data.table("archived_history"))

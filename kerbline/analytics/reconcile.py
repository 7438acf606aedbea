"""Reconciliation reports for tables that should be consistent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.functions.times import parse_timestamp
from kerbline.models.current import KEY, get_latest_rows
from kerbline.models.staging import stage


def current_against_log(current: DataFrame, log: DataFrame) -> DataFrame:
    """Find mismatches between current and latest log rows, e.g. skipped merges or manual edits."""

    def prepare_for_diff(df: DataFrame, name: str) -> DataFrame:
        updated_at = F.col("source_updated_at").alias(f"{name}_updated_at")
        return stage(df).select(
            *KEY, updated_at, F.struct(*schemas.BUSINESS_COLUMNS).alias(name)
        )

    finding = (
        F.when(F.isnull("current"), "missing_in_current")
        .when(F.isnull("log"), "missing_in_log")
        .when(_is_older("current_updated_at", "log_updated_at"), "behind")
        .when(_is_older("log_updated_at", "current_updated_at"), "ahead")
        .when(F.col("current") != F.col("log"), "content_differs")
    )
    return (
        prepare_for_diff(current, "current")
        .join(prepare_for_diff(get_latest_rows(log), "log"), KEY, "full")
        .select(*KEY, finding.alias("finding"), "current_updated_at", "log_updated_at")
        .where(F.isnotnull("finding"))
    )


def source_against_current(records: DataFrame, current: DataFrame) -> DataFrame:
    """Find incidents that are not loaded, out of sync with the source, or withdrawn from it.

    Merges never delete, so withdrawn incidents accumulate.
    """
    source = (
        records.where(F.isnotnull("id"))
        .groupBy(F.col("id").alias("incident_id"))
        .agg(F.max(parse_timestamp("sys_updated_at")).alias("source_updated_at"))
        .withColumn("is_served", F.lit(True))
    )
    target = current.select(
        *KEY,
        F.col("source_updated_at").alias("current_updated_at"),
        F.lit(True).alias("is_stored"),
    )
    finding = (
        F.when(F.isnull("is_stored"), "not_loaded")
        .when(F.isnull("is_served"), "withdrawn")
        .when(_is_older("current_updated_at", "source_updated_at"), "outdated")
        .when(_is_older("source_updated_at", "current_updated_at"), "ahead")
    )
    return (
        source.join(target, KEY, "full")
        .select(
            *KEY, finding.alias("finding"), "source_updated_at", "current_updated_at"
        )
        .where(F.isnotnull("finding"))
    )


def find_stale_facts(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Find incrementally maintained enriched fact rows that differ from a full rebuild."""
    grain = ["snapshot_id", *KEY]
    column_groups = {
        "attributes_stale": F.struct("incident_info_asof", "description_asof"),
        "period_stale": F.struct("valid_from", "valid_to"),
        "flag_stale": F.struct("used_current_fallback"),
    }
    values = F.struct(*(value.alias(name) for name, value in column_groups.items()))
    old, new = F.col("old"), F.col("new")
    return (
        stored.select(*grain, values.alias("old"))
        .join(rebuilt.select(*grain, values.alias("new")), grain)
        .where(old != new)
        .select(
            *grain, *((old[name] != new[name]).alias(name) for name in column_groups)
        )
    )


def _is_older(left: str, right: str) -> Column:
    """Return whether timestamp `left` is earlier than `right`, with nulls ordered first."""
    return (F.isnull(left) & F.isnotnull(right)) | (F.col(left) < F.col(right))

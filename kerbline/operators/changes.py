"""Incremental updates to a table of validity periods from new or late-arriving rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.sources.scratch import Scratch
from kerbline.sources.values import compute_aggregates

CHANGE_TYPE = "change_type"
ADDED = "added"
CHANGED = "changed"
REMOVED = "removed"
RECOMPUTE_FROM = "rework_from"


def find_recompute_points(
    incoming: DataFrame,
    time_column: str,
    periods: DataFrame,
    start_column: str,
    keys: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Find each incoming key's `rework_from` timestamp, before which no period can change.

    This is the last stored period start before the key's earliest incoming row, or that row's
    time if there is none. Recompute cost therefore scales with lateness, not history length.
    """
    earliest = scratch.keep(
        incoming.groupBy(*keys).agg(F.min(time_column).alias(RECOMPUTE_FROM))
    )
    bounds = compute_aggregates(
        earliest, low=F.min(keys[0]), high=F.max(keys[0]), last=F.max(RECOMPUTE_FROM)
    )
    # Files are sorted by key, so data skipping on min/max statistics prunes most periods.
    pruning_filter = F.col(keys[0]).between(bounds.low, bounds.high) & (
        F.col(start_column) < bounds.last
    )
    last_starts = (
        periods.where(pruning_filter)
        .join(earliest, list(keys))
        .where(F.col(start_column) < F.col(RECOMPUTE_FROM))
        .groupBy(*keys)
        .agg(F.max(start_column).alias(RECOMPUTE_FROM))
    )
    recompute_points = (
        earliest.union(last_starts)
        .groupBy(*keys)
        .agg(F.min(RECOMPUTE_FROM).alias(RECOMPUTE_FROM))
    )
    return scratch.keep(recompute_points)


def filter_from_recompute_points(
    df: DataFrame, time_column: str, recompute_points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows at or after their key's timestamp from `find_recompute_points`."""
    return (
        df.join(recompute_points, list(keys))
        .where(F.col(time_column) >= F.col(RECOMPUTE_FROM))
        .select(*df.columns)
    )


def compute_diff(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare two tables by key and return the rows that differ, with a `change_type`.

    Added and changed rows have their new values; removed rows have their old values.
    """
    value_struct = F.struct(
        *(column for column in old_df.columns if column not in keys)
    )
    joined = old_df.select(*keys, value_struct.alias("_old")).join(
        new_df.select(*keys, value_struct.alias("_new")), list(keys), "full"
    )
    change_type = (
        F.when(F.isnull("_old"), ADDED)
        .when(F.isnull("_new"), REMOVED)
        .otherwise(CHANGED)
    )
    return (
        joined.where(~F.col("_old").eqNullSafe(F.col("_new")))
        .select(
            *keys,
            F.coalesce("_new", "_old").alias("_row"),
            change_type.alias(CHANGE_TYPE)
        )
        .select(*keys, "_row.*", CHANGE_TYPE)
        .select(*old_df.columns, CHANGE_TYPE)
    )


def apply_diff(old_df: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply the output of `compute_diff` to `old_df` and return the updated table."""
    upserts = changes.where(F.col(CHANGE_TYPE) != REMOVED).drop(CHANGE_TYPE)
    return old_df.join(changes.select(*keys), list(keys), "left_anti").unionByName(
        upserts
    )

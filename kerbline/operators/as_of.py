"""Point-in-time (as-of) join."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.operators.hot_keys import SLICE, HotKeys


def as_of_join(
    facts: DataFrame,
    keys: Sequence[str],
    time_column: str,
    dimensions: Mapping[str, DataFrame],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join each fact to the row of each dimension that was valid for its key at `time_column`.

    Each dimension must have the key columns and non-empty, non-overlapping validity periods
    [`valid_from`, `valid_to`). A null or missing bound is treated as unbounded. Each match is
    added as a struct column named after the dimension, or null if there is no match. Facts are
    never dropped or duplicated.

    A range join would compare every fact with every version of the same key. Instead, facts and
    versions are sorted together in one shuffle and versions are forward-filled. Hot keys are
    split into time slices, and each version is replicated to every slice it overlaps.
    """
    unbounded = F.lit(None).cast(facts.schema[time_column].dataType)
    periods = [
        dim_df.select(
            *keys,
            (
                F.col("valid_from") if "valid_from" in dim_df.columns else unbounded
            ).alias(time_column),
            (F.col("valid_to") if "valid_to" in dim_df.columns else unbounded).alias(
                "_end"
            ),
            F.struct(
                *(column for column in dim_df.columns if column not in keys)
            ).alias(name),
        )
        for name, dim_df in dimensions.items()
    ]
    versions = reduce(_union_by_name, periods).withColumn("_is_fact", F.lit(False))
    tagged_facts = facts.withColumn("_is_fact", F.lit(True))

    if hot_keys is None:
        hot_keys = HotKeys.find(
            _union_by_name(tagged_facts, versions), keys, time_column
        )
    partition_columns = list(keys)
    if hot_keys:
        tagged_facts = hot_keys.spread_points(tagged_facts, time_column)
        versions = hot_keys.spread_periods(versions, time_column, "_end")
        partition_columns.append(SLICE)

    fill_window = (
        Window.partitionBy(*partition_columns)
        .orderBy(time_column, "_is_fact")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = (
        _union_by_name(tagged_facts, versions)
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(fill_window)
                for name in dimensions
            }
        )
        .where("_is_fact")
    )
    for name, dim_df in dimensions.items():
        if "valid_to" in dim_df.columns:
            valid_to = F.col(name)["valid_to"]
            still_valid = valid_to.isNull() | (F.col(time_column) < valid_to)
            matched = matched.withColumn(name, F.when(still_valid, F.col(name)))
    return matched.select(*facts.columns, *dimensions)


def _union_by_name(one: DataFrame, other: DataFrame) -> DataFrame:
    return one.unionByName(other, allowMissingColumns=True)

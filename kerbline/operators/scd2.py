"""Build and repair slowly changing dimension (SCD) Type 2 histories."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.ranking import descending_order
from kerbline.operators.timeline import Timeline


def detect_version_starts(
    observations: Timeline, attributes: Sequence[str]
) -> Timeline:
    """Return the observations that start a new version.

    A version starts when any attribute was null in the previous observation, or is non-null in
    both and has changed. The comparison is deliberately not null-safe: a change to null does not
    start a version, so the history retains the last known value at that timestamp.
    """
    previous = F.col("_before")
    is_version_start = reduce(
        operator.or_,
        (
            previous[name].isNull() | (previous[name] != F.col(name))
            for name in attributes
        ),
    )
    return observations.with_previous("_before", F.struct(*attributes)).where(
        is_version_start
    )


def close_periods(version_starts: Timeline, attributes: Sequence[str]) -> DataFrame:
    """End each version at the start of the next. The latest is open-ended and marked current."""
    return version_starts.with_next("_until", F.col(version_starts.time)).select(
        *version_starts.keys,
        *attributes,
        F.col(version_starts.time).alias("valid_from"),
        F.col("_until").alias("valid_to"),
        F.isnull("_until").alias("is_current"),
    )


def repair_periods(
    history: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Rebuild contiguous validity periods for each key from `valid_from`.

    Rows with a null `valid_from` are dropped, and rows with the same key and start are
    deduplicated to the longest period. The original end is preserved as `old_valid_to`, and
    `defect` classifies it as `overlap`, `gap` or `none`.
    """
    versions = history.where(F.isnotnull("valid_from")).withColumnRenamed(
        "valid_to", "old_valid_to"
    )
    longest_first = [F.desc_nulls_first("old_valid_to"), *descending_order(*attributes)]
    version_starts = Timeline.of(versions, keys, "valid_from", prefer=longest_first)
    old_end = F.col("old_valid_to")
    new_end = F.col("valid_to")
    defect = (
        F.when(old_end.eqNullSafe(new_end), "none")
        .when(old_end.isNull() | (old_end > new_end), "overlap")
        .otherwise("gap")
    )
    return close_periods(version_starts, [*attributes, "old_valid_to"]).select(
        *keys,
        *attributes,
        "valid_from",
        new_end,
        "is_current",
        old_end,
        defect.alias("defect"),
    )

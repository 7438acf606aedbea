"""Exact percentiles and heavy hitters, computed without loading a whole group into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.numbers import floor_div

_BLOCK_WIDTH = 1024
_HASH_BUCKETS = 16_384


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute the `count`, `mean` and named percentiles of an integer column per key.

    Uses the nearest-rank method: the smallest value with at least that percentage of the group
    at or below it. Rows are aggregated into a histogram, with cumulative counts computed within
    blocks of 1024 values and then across blocks. Spark's built-in exact percentile would instead
    collect all of a group's values in one buffer.
    """
    histogram = (
        df.groupBy(*keys, value_column)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_block", floor_div(F.col(value_column), _BLOCK_WIDTH))
    )
    block_counts = histogram.groupBy(*keys, "_block").agg(F.sum("_rows").alias("_rows"))
    key_window = Window.partitionBy(*keys)
    block_offsets = block_counts.select(
        *keys,
        "_block",
        (F.sum("_rows").over(key_window.orderBy("_block")) - F.col("_rows")).alias(
            "_below"
        ),
        F.sum("_rows").over(key_window).alias("_total"),
    )
    block_running_count = F.sum("_rows").over(
        Window.partitionBy(*keys, "_block").orderBy(value_column)
    )
    candidates = {
        name: F.when(
            F.col("_rank") * 100 >= F.col("_total") * percent, F.col(value_column)
        )
        for name, percent in percentiles.items()
    }
    return (
        histogram.join(block_offsets, [*keys, "_block"])
        .withColumn("_rank", F.col("_below") + block_running_count)
        .groupBy(*keys)
        .agg(
            F.sum("_rows").alias("count"),
            *(F.min(candidate).alias(name) for name, candidate in candidates.items()),
            (
                F.sum(F.col(value_column).cast("double") * F.col("_rows"))
                / F.sum("_rows")
            ).alias("mean"),
        )
    )


def heavy_hitters(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Return the string column values that occur in at least 1/`k` of rows, with exact counts.

    The first pass counts hash buckets instead of values. A heavy hitter always hashes to a heavy
    bucket, and a column has at most `k` heavy buckets, so the second pass can drop nearly all other
    values before the shuffle (Fang et al., "Computing iceberg queries efficiently", 1998).
    """
    is_heavy = F.col("count") * k >= df.count()
    values = (
        df.unpivot([], list(columns), "column_name", "value")
        .where(F.isnotnull("value"))
        .withColumn("_bucket", F.pmod(F.xxhash64("value"), F.lit(_HASH_BUCKETS)))
    )
    heavy_buckets = values.groupBy("column_name", "_bucket").count().where(is_heavy)
    candidates = values.join(
        F.broadcast(heavy_buckets), ["column_name", "_bucket"], "left_semi"
    )
    return candidates.groupBy("column_name", "value").count().where(is_heavy)

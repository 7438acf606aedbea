"""Top-N selection per key and global ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def descending_order(*columns: str) -> list[Column]:
    """Return a descending, nulls-last sort expression for each column."""
    return [F.desc_nulls_last(column) for column in columns]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows per key, numbered from 1 in `rank_col`.

    Spark plans the filter as a partial WindowGroupLimit: each input task keeps only its own top
    rows per key before the shuffle, so a heavily skewed key costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate to the first row per key by `order_by`, pruning rows before the shuffle."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def rank_by_count(groups: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add `rank_col`, ranking by `count_col` descending. Ties share a rank, as in SQL RANK.

    Only the distinct counts are sorted. Counts that sum to N have fewer than sqrt(2N) distinct
    values, which bounds the size of both the window and the broadcast.
    """
    preceding = Window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        groups.groupBy(count_col)
        .agg(F.count("*").alias("_groups"))
        .select(
            count_col,
            (F.coalesce(F.sum("_groups").over(preceding), F.lit(0)) + 1).alias(
                rank_col
            ),
        )
    )
    return groups.join(F.broadcast(ranks), count_col).select(*groups.columns, rank_col)

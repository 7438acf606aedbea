"""Generic data quality checks. Each returns its violations, so an empty result means it passed."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_COUNT = "row_count"


def count_nulls(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `null_rows` and `total_rows` for each of `columns` in a single pass."""
    counts = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.count_if(F.isnull(column)).alias("null_rows"),
            F.count("*").alias("total_rows"),
        )
        for column in columns
    )
    return rows.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def find_duplicate_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the combinations of `columns` that occur more than once, treating nulls as equal."""
    return _count_by(rows, columns).where(F.col(ROW_COUNT) > 1)


def find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the non-null values of `column` that occur more than once."""
    return find_duplicate_keys(rows.where(F.isnotnull(column)), [column])


def find_unaccepted_values(
    rows: DataFrame, column: str, accepted: Collection[str]
) -> DataFrame:
    """Return the non-null values of `column` that are not in `accepted`."""
    return _count_by(rows.where(~F.col(column).isin(*accepted)), [column])


def find_orphans(child_df: DataFrame, parent_df: DataFrame, column: str) -> DataFrame:
    """Return non-null foreign keys with no parent row. Aggregates before the join to avoid skew."""
    key_counts = _count_by(child_df.where(F.isnotnull(column)), [column])
    return key_counts.join(parent_df.select(column), column, "left_anti")


def find_multiple_current(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with more than one row flagged as current."""
    return find_duplicate_keys(history.where("is_current"), keys)


def has_empty_period() -> Column:
    """Check whether a closed version ends at or before its start."""
    return F.col("valid_to") <= F.col("valid_from")


def _count_by(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.groupBy(*columns).agg(F.count("*").alias(ROW_COUNT))

"""Join-based upserts, since plain Parquet does not support MERGE."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all incoming rows plus the stored rows with no matching incoming key.

    Unlike an outer join, the anti join can broadcast a small incoming side, which avoids
    shuffling the wide stored rows.
    """
    unmatched = stored.join(incoming.select(*keys), list(keys), "left_anti")
    return incoming.select(*stored.columns).unionByName(unmatched)


def select_rows_to_upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    update_condition: Column,
    report: Sequence[str] = (),
) -> DataFrame:
    """Return the incoming rows that have a new key or satisfy `update_condition`.

    Both inputs must be unique on `keys`. The condition references their columns as `stored.x`
    and `incoming.x`; if it evaluates to null, the stored row is retained. Each stored column in
    `report` is added as `replaced_x`. No other stored columns are read.
    """
    # Prefilter with a semi join, which can broadcast the small incoming side; the left join cannot.
    matched = stored.join(incoming.select(*keys), list(keys), "left_semi")
    join_condition = [
        F.col(f"stored.{key}") == F.col(f"incoming.{key}") for key in keys
    ]
    replaced_cols = (
        F.col(f"stored.{name}").alias(f"replaced_{name}") for name in report
    )
    return (
        incoming.alias("incoming")
        .join(matched.alias("stored"), join_condition, "left")
        .where(F.isnull(f"stored.{keys[0]}") | update_condition)
        .select("incoming.*", *replaced_cols)
    )

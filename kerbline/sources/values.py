"""Helpers for passing small amounts of data between driver-side Python and Spark."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the planner knows its size."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def compute_aggregates(df: DataFrame, **aggregates: Column) -> Row:
    """Compute global aggregates in a single pass. Returned timestamps are timezone-aware."""
    agg_df = df.agg(*(expr.alias(name) for name, expr in aggregates.items()))
    return Row(**agg_df.toArrow().to_pylist()[0])

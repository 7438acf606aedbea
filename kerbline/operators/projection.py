"""Prevent Catalyst from re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated only once, for reused expensive expressions such as parsing.

    Predicate pushdown inlines a projected expression into every filter that references it.
    Catalyst cannot inline through a generator, so the value is exploded from a one-element array.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))

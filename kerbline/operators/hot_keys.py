"""Skew handling: split each hot key's timeline into slices that can be processed in parallel.

Spark splits skewed joins automatically, but a window sends all rows of a key to one task. This
module samples the data to find keys that would overload a task, and slice boundaries that split
their rows evenly however they cluster in time. The sample only affects partitioning: results are
the same with any boundaries, or none.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.operators.projection import with_computed_once

SLICE = "_slice"
# Minimum target slice size; below it, the overhead of an extra task outweighs the benefit.
MIN_SLICE_ROWS_SETTING = "spark.kerbline.minSliceRows"
MIN_SLICE_ROWS = 100_000
# Caps the total number of slices across all hot keys, which also bounds the broadcast size.
MAX_SLICES = 20_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 100

_SLICE_BOUNDARIES = "_cuts"


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys and their ascending slice boundaries (`cuts`). Keys must not be null.

    Slice n of a key spans boundary n to boundary n + 1. A timestamp with more rows than fit in
    one slice appears as a repeated boundary.
    """

    keys: tuple[str, ...]
    cuts: DataFrame | None = None
    most_cuts: int = 0
    slices: int = 0

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str], *time_columns: str) -> "HotKeys":
        """Find keys with more than two slices of rows and compute boundaries on `time_columns`.

        Counts and samples `df`, so pass a plain scan rather than the result of a shuffle.
        """
        spark = df.sparkSession
        total_rows = df.count()
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        target_slices = min(
            SLICES_PER_PARTITION * num_partitions, MAX_SLICES // len(time_columns)
        )
        min_slice_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))
        )
        rows_per_slice = max(min_slice_rows, total_rows // target_slices + 1)
        if total_rows < 2 * rows_per_slice:
            return cls(tuple(keys))

        # The sample holds at most about two million timestamps, regardless of table size.
        stride = min(SAMPLES_PER_SLICE, rows_per_slice)
        sample = df.select(*keys, *time_columns).sample(stride / rows_per_slice, seed=0)
        sorted_times = F.sort_array(F.collect_list("_time"))
        boundaries_df = (
            sample.select(*keys, F.explode(F.array(*time_columns)).alias("_time"))
            .groupBy(*keys)
            .agg(
                F.filter(sorted_times, lambda _, i: (i > 0) & (i % stride == 0)).alias(
                    _SLICE_BOUNDARIES
                )
            )
            .where(F.size(_SLICE_BOUNDARIES) >= 2 * len(time_columns))
        )
        table = boundaries_df.toArrow()
        if table.num_rows == 0:
            return cls(tuple(keys))
        counts = [len(boundaries) for boundaries in table[_SLICE_BOUNDARIES]]
        boundaries = F.broadcast(spark.createDataFrame(table, boundaries_df.schema))
        return cls(
            tuple(keys),
            boundaries,
            most_cuts=max(counts),
            slices=sum(counts) + len(counts),
        )

    def __bool__(self) -> bool:
        return self.cuts is not None

    def ordinary_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not hot."""
        return df.join(self.cuts.select(*self.keys), list(self.keys), "left_anti")

    def hot_rows(self, df: DataFrame, time_column: str) -> DataFrame:
        """Return the rows of hot keys with their slice number. Equal timestamps share a slice."""
        df = df.join(self.cuts, list(self.keys))
        return self._count_cuts(df, SLICE, F.col(time_column), inclusive=True).drop(
            _SLICE_BOUNDARIES
        )

    def spread_points(self, df: DataFrame, time_column: str) -> DataFrame:
        """Assign each row to one slice covering its timestamp; non-hot keys always get slice 0.

        Rows on a boundary are distributed across all slices that share it. The input partition ID
        is used as the salt, which splits even identical rows and is stable across task retries.
        """
        df = df.join(self.cuts, list(self.keys), "left")
        df = self._count_cuts(df, "_first", F.col(time_column), inclusive=False)
        df = self._count_cuts(df, "_last", F.col(time_column), inclusive=True)
        salt = F.spark_partition_id() % (F.col("_last") - F.col("_first") + 1)
        return df.withColumn(SLICE, F.col("_first") + salt).drop(
            _SLICE_BOUNDARIES, "_first", "_last"
        )

    def spread_periods(
        self, df: DataFrame, start_column: str, end_column: str
    ) -> DataFrame:
        """Replicate each row to every slice its period overlaps, treating null bounds as unbounded.

        If a key's periods do not overlap each other, this adds at most one row per boundary.
        """
        df = df.join(self.cuts, list(self.keys), "left")
        df = self._count_cuts(df, "_first", F.col(start_column), inclusive=False)
        df = self._count_cuts(df, "_last", F.col(end_column), inclusive=False)
        is_open_ended = F.isnull(end_column) & F.isnotnull(_SLICE_BOUNDARIES)
        df = df.withColumn(
            "_last",
            F.when(is_open_ended, F.size(_SLICE_BOUNDARIES)).otherwise(F.col("_last")),
        )
        slices = F.explode(F.sequence("_first", "_last"))
        return (
            df.drop(_SLICE_BOUNDARIES).withColumn(SLICE, slices).drop("_first", "_last")
        )

    def _count_cuts(
        self, df: DataFrame, output_column: str, timestamp: Column, inclusive: bool
    ) -> DataFrame:
        """Add the number of boundaries before (or at) `timestamp`, by binary search in generated code."""
        df = df.withColumn(output_column, F.lit(0))
        for bit in reversed(range(self.most_cuts.bit_length())):
            step = 1 << bit
            boundary = F.get(_SLICE_BOUNDARIES, F.col(output_column) + (step - 1))
            should_advance = (
                boundary <= timestamp if inclusive else boundary < timestamp
            )
            df = df.withColumn(
                output_column,
                F.col(output_column) + F.when(should_advance, step).otherwise(0),
            )
        # Prevent the optimizer from inlining the steps into an exponentially large expression.
        return with_computed_once(df, output_column, F.col(output_column))

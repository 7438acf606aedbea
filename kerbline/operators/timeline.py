"""Skew-aware window functions that distribute hot keys across multiple tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbline.operators.hot_keys import SLICE, HotKeys
from kerbline.operators.ranking import first_per_key


@dataclass(frozen=True)
class Timeline:
    """Time-ordered rows per key, unique on key and time.

    Non-skewed keys are shuffled once, and all window operations reuse that partitioning. Hot
    keys are split into slices (see `HotKeys`). Their windows run per slice, and values from
    other slices come from a broadcast summary with one row per slice.
    """

    keys: tuple[str, ...]
    time: str
    ordinary: DataFrame
    hot: DataFrame | None
    # Target partition count for the hot rows; 0 once they have been repartitioned.
    pending_tasks: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        time_col: str,
        prefer: Sequence[Column] = (),
        hot_keys: HotKeys | None = None,
    ) -> "Timeline":
        """Build a timeline ordered by `time_col`, a non-null column of any sortable type.

        Rows are deduplicated on key and time, keeping the first in `prefer` order. Without
        `prefer`, they must already be unique. Pass `hot_keys` to skip hot key detection on `df`.
        """
        if hot_keys is None:
            hot_keys = HotKeys.find(df, keys, time_col)
        ordinary = (hot_keys.ordinary_rows(df) if hot_keys else df).repartition(*keys)
        if prefer:
            ordinary = first_per_key(ordinary, [*keys, time_col], prefer)
        if not hot_keys:
            return cls(tuple(keys), time_col, ordinary, None)
        hot = hot_keys.hot_rows(df, time_col)
        if prefer:
            # Duplicates are pruned before any shuffle. Time goes first as the most selective key.
            hot = first_per_key(hot, [time_col, *keys], prefer)
        return cls(tuple(keys), time_col, ordinary, hot, hot_keys.slices)

    def where(self, condition: Column) -> "Timeline":
        """Filter the timeline. Subsequent operations see only the matching rows."""
        hot = None if self.hot is None else self.hot.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), hot=hot)

    def select(self, *columns: Column | str) -> DataFrame:
        """Return `columns` for both hot and non-skewed keys as a single DataFrame."""
        df = self.ordinary
        if self.hot is not None:
            df = df.unionByName(self.hot.drop(SLICE))
        return df.select(*columns)

    def with_previous(self, name: str, value: Column) -> "Timeline":
        """Add `value` from the previous row (lag). Wrap nullable values in a struct."""
        return self._with_context(
            name,
            value,
            look=lambda column, window, order: F.lag(column).over(
                window.orderBy(order)
            ),
            summary=F.max_by(value, self.time),
            combine=F.coalesce,
        )

    def with_next(self, name: str, value: Column) -> "Timeline":
        """Add `value` from the next row (lead). Wrap nullable values in a struct."""
        return self._with_context(
            name,
            value,
            look=lambda column, window, order: F.lead(column).over(
                window.orderBy(order)
            ),
            summary=F.min_by(value, self.time),
            combine=F.coalesce,
        )

    def with_greatest_before(self, name: str, value: Column) -> "Timeline":
        """Add the maximum non-null `value` over all preceding rows."""
        return self._with_context(
            name,
            value,
            look=lambda column, window, order: F.max(column).over(
                _preceding_window(window, F.asc(order))
            ),
            summary=F.max(value),
            combine=F.greatest,
        )

    def with_least_after(self, name: str, value: Column) -> "Timeline":
        """Add the minimum non-null `value` over all following rows."""
        return self._with_context(
            name,
            value,
            look=lambda column, window, order: F.min(column).over(
                _preceding_window(window, F.desc(order))
            ),
            summary=F.min(value),
            combine=F.least,
        )

    def _with_context(
        self,
        name: str,
        value: Column,
        look: Callable[[Column, WindowSpec, str], Column],
        summary: Column,
        combine: Callable[[Column, Column], Column],
    ) -> "Timeline":
        """Apply `look` within slices and across per-slice `summary` values, then `combine` both."""
        key_window = Window.partitionBy(*self.keys)
        ordinary = self.ordinary.withColumn(name, look(value, key_window, self.time))
        if self.hot is None:
            return replace(self, ordinary=ordinary)

        slice_keys = [*self.keys, SLICE]
        cross_slice_values = (
            self.hot.groupBy(*slice_keys)
            .agg(summary.alias("_summary"))
            .select(
                *slice_keys, look(F.col("_summary"), key_window, SLICE).alias("_beyond")
            )
        )
        # Use an explicit count: hot key rows compress so well that AQE would coalesce the slices.
        num_partitions = self.pending_tasks
        hot = (
            self.hot.repartition(num_partitions, *slice_keys)
            if num_partitions
            else self.hot
        )
        hot = (
            hot.withColumn(
                "_within", look(value, Window.partitionBy(*slice_keys), self.time)
            )
            .join(F.broadcast(cross_slice_values), slice_keys, "left")
            .withColumn(name, combine(F.col("_within"), F.col("_beyond")))
            .drop("_within", "_beyond")
        )
        return replace(self, ordinary=ordinary, hot=hot, pending_tasks=0)


def _preceding_window(window: WindowSpec, order_by: Column) -> WindowSpec:
    return window.orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)

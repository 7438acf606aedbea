"""Utilities for passing Arrow data to NumPy code in bounded-size batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    order_by: Iterable[str] = (),
) -> DataFrame:
    """Apply `func` to batches of complete groups, sorted by the integer `key`, then `order_by`.

    Unlike `applyInArrow`, this processes thousands of small groups per call. The caller must
    ensure that no group is large.
    """

    def process_partition(batches):
        return map(func, _rebatch_by_group(batches, key))

    return (
        df.repartition(key)
        .sortWithinPartitions(key, *order_by)
        .mapInArrow(process_partition, schema)
    )


def runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the (start, end) offsets of each run of consecutive equal keys."""
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(keys)] if len(keys) else [])


def split_by_text_size(
    batch: pa.RecordBatch, text_column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices with about `target_bytes` in `text_column`."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(batch[text_column]).fill_null(0).to_numpy()
    )
    return (
        batch.slice(start, end - start)
        for start, end in runs(cumulative_bytes // target_bytes)
    )


def as_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Decode equal-length binary values into a matrix with one row per value."""
    buffer = b"".join(values.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, dtype).reshape(len(values), -1)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)

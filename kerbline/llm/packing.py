"""Pack documents into training sequences using best-two-fit (Friesen and Langston, 1991).

Bin packing depends only on piece lengths, and there are at most `capacity` distinct lengths. The
algorithm therefore runs on a length histogram, whose size does not grow with the corpus, and fills
many sequences with the same pattern in one step. Spark then assigns pieces to the slots in that
plan. The result matches packing the whole corpus at once, regardless of partitioning.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from kerbline.llm.batches import split_by_text_size
from kerbline.llm.frames import (
    alias_columns,
    as_valid_utf8,
    broadcast_if_small,
    quoted_col,
)
from kerbline.llm.tokens import broadcast_encoder
from kerbline.sources.scratch import materialize
from kerbline.sources.values import create_local_df

CAPACITY = 2048

_TEXT_BATCH_BYTES = 6 << 20
_PIECE_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "shard": pa.int32(),
        "rank_in_shard": pa.int64(),
    }
)
_PLACEMENT_SCHEMA = StructType(
    [
        StructField(name, LongType())
        for name in (
            "length",
            "first_rank",
            "pieces",
            "abreast",
            "first_sequence",
            "first_offset",
        )
    ]
)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences of `capacity` tokens, returning one row per document piece.

    Each document is tokenized and terminated with `eos_token_id`. Only documents that exceed the
    capacity are split, into full-length pieces and a remainder. The output columns are the integer
    id, `piece` (0-based), `start` (token offset in the document), `length`, `ids` (little-endian
    uint32), `sequence_id` (0-based) and `offset` (contiguous from 0 within the sequence).

    Null or empty text yields one piece containing only `eos_token_id`. Every row is packed, even
    with a null or duplicate id. Other columns are ignored, and empty input gives empty output.
    """
    texts = documents.select(
        *alias_columns(
            id=quoted_col(id_column).cast("long"), text=as_valid_utf8(text_column)
        )
    )
    pieces = materialize(
        _split_into_pieces(texts, tokenizer_file, capacity, eos_token_id)
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shard_counts = pieces.groupBy("length", "shard").count()
    shard_counts = materialize(
        shard_counts.withColumn("in_earlier_shards", running_count - F.col("count"))
    )

    histogram = dict(shard_counts.groupBy("length").sum("count").collect())
    plan = _generate_placements(best_two_fit(histogram, capacity))
    placements = F.broadcast(
        create_local_df(documents.sparkSession, plan, _PLACEMENT_SCHEMA)
    )

    slot_index = (
        F.col("in_earlier_shards") + F.col("rank_in_shard") - F.col("first_rank")
    )
    position_columns = alias_columns(
        sequence_id=F.col("first_sequence")
        + F.call_function("div", slot_index, F.col("abreast")),
        offset=F.col("first_offset") + slot_index % F.col("abreast") * F.col("length"),
    )
    return (
        pieces.join(broadcast_if_small(shard_counts), ["length", "shard"])
        .join(placements, "length")
        .where(slot_index.between(0, F.col("pieces") - 1))
        .select(
            F.col("id").alias(id_column),
            "piece",
            "start",
            "length",
            "ids",
            *position_columns,
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated `ids` and its pieces' start `offsets`."""
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    sequences = pieces.groupBy("sequence_id").agg(sorted_parts)
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each pattern of piece lengths and the number of consecutive sequences that use it.

    Each sequence is filled greedily with the longest piece that fits. If space remains, its
    shortest piece is replaced by the best-fitting pair of unpacked pieces, if that wastes less.
    """
    remaining = +Counter(histogram)
    while remaining:
        lengths = sorted(remaining)
        greedy_pattern, free_space = _fill_greedily(remaining, lengths, capacity)
        pattern, shortest = greedy_pattern, min(greedy_pattern)
        if free_space:
            pair = _find_best_pair(remaining - greedy_pattern, free_space + shortest)
            if sum(pair) > shortest:
                pattern = greedy_pattern - Counter([shortest]) + Counter(pair)
        required = greedy_pattern + (
            Counter(pair) if pattern is not greedy_pattern else Counter()
        )
        repeats = 1 + min(
            (remaining[length] - required[length]) // pattern[length]
            for length in pattern
        )
        remaining -= Counter(
            {length: count * repeats for length, count in pattern.items()}
        )
        yield pattern, repeats


def _fill_greedily(
    remaining: Counter, lengths: list[int], free_space: int
) -> tuple[Counter, int]:
    pattern, end = Counter(), len(lengths)
    while end := bisect_right(lengths, free_space, hi=end):
        end -= 1
        length = lengths[end]
        pattern[length] = min(remaining[length], free_space // length)
        free_space -= length * pattern[length]
    return pattern, free_space


def _find_best_pair(remaining: Counter, free_space: int) -> list[int]:
    """Return the two lengths that best fill `free_space`, or []. Ties go to the most even pair."""
    lengths = np.array(
        sorted(
            [*remaining, *(length for length, count in remaining.items() if count > 1)]
        )
    )
    shorter_idx = np.arange(len(lengths))[::-1]
    longer_idx = (
        np.searchsorted(lengths, free_space - lengths[shorter_idx], side="right") - 1
    )
    pairs = lengths[
        np.stack([shorter_idx, longer_idx], axis=1)[longer_idx > shorter_idx]
    ]
    return pairs[pairs.sum(axis=1).argmax()].tolist() if len(pairs) else []


def _generate_placements(
    patterns: Iterable[tuple[Counter, int]],
) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and length, mapping piece ranks to sequences and offsets."""
    assigned_counts, first_sequence = Counter(), 0
    for pattern, repeats in patterns:
        offset = 0
        for length, per_sequence in sorted(pattern.items(), reverse=True):
            yield length, assigned_counts[
                length
            ], per_sequence * repeats, per_sequence, first_sequence, offset
            assigned_counts[length] += per_sequence * repeats
            offset += per_sequence * length
        first_sequence += repeats


def _split_into_pieces(
    texts: DataFrame, tokenizer_file: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize and split texts, ranking each piece among those of its length in its partition."""
    get_encoder = broadcast_encoder(texts.sparkSession, tokenizer_file)
    eos = np.array([eos_token_id], "<u4")

    def generate_pieces(
        chunk: pa.RecordBatch, length_counts: Counter
    ) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        for doc_id, encoded in zip(
            chunk["id"].to_pylist(), get_encoder().encode(chunk["text"])
        ):
            ids = np.concatenate([encoded.values, eos], dtype=eos.dtype)
            for piece_index, start in enumerate(range(0, len(ids), capacity)):
                piece = ids[start : start + capacity]
                yield doc_id, piece_index, start, len(
                    piece
                ), piece.tobytes(), partition_id, length_counts[len(piece)]
                length_counts[len(piece)] += 1

    def split_batches(batches):
        length_counts = Counter()
        for batch in batches:
            for chunk in split_by_text_size(batch, "text", _TEXT_BATCH_BYTES):
                yield pa.record_batch(
                    list(zip(*generate_pieces(chunk, length_counts))), _PIECE_SCHEMA
                )

    return texts.mapInArrow(split_batches, from_arrow_schema(_PIECE_SCHEMA))

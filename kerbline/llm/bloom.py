"""Two-pass Bloom filter for duplicate keys, using built-in aggregates and bitwise operations.

The first pass builds a blocked counting filter: each key hashes to one block, and to one of seven
8-bit counters in each of the block's eight lanes. Adding lanes adds their packed counters, so
partial results merge with a plain `sum` and the filter stays distributed. A key can be a duplicate
only if all its counters reach two. Only those counters are retained, as bits, and folded into a
bounded-size bitmap. The second pass probes that bitmap without shuffling the rows.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.frames import fits_broadcast
from kerbline.sources.scratch import Scratch, materialize

MAX_FILTER_BYTES = 256 << 20

_COUNTER_BITS = 8
_COUNTERS_PER_LANE = 7
_LANES = range(_COUNTER_BITS)
_LOWEST_COUNTER_BITS = int("01" * _COUNTERS_PER_LANE, 16)
# Up to this many keys per block, the false positive rate stays below 1%.
_KEYS_PER_BLOCK = 4
_WORDS_PER_PAGE = 64


def flag_possible_duplicates(
    df: DataFrame, key: str, flag_column: str, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Add `flag_column`, true for every row with a duplicate `key`, with about 1% false positives.

    `df` is scanned once eagerly and again for the result, and is not shuffled. The bitmap needs
    two to four bytes per duplicate key. Capping it at `max_filter_bytes` raises the false positive
    rate but never causes false negatives.
    """
    with Scratch(df.sparkSession) as scratch:
        num_blocks = _next_power_of_two(df.count() / _KEYS_PER_BLOCK)
        duplicate_blocks = scratch.keep(_find_duplicate_blocks(df, key, num_blocks))
        return _probe(
            df,
            key,
            flag_column,
            duplicate_blocks,
            min(8 * num_blocks, max_filter_bytes),
        )


def filter_possible_matches(df: DataFrame, key: str, lookup_df: DataFrame) -> DataFrame:
    """Keep rows whose `key` may be in the materialized `lookup_df`, without shuffling `df`."""
    return _flag_possible_matches(df, key, lookup_df).where("_wanted").drop("_wanted")


def sparse_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join wide rows (`left` or `left_anti`) to a materialized table that matches only some.

    A small `lookup_df` is broadcast. Otherwise only candidate matches are shuffled, and `df` is
    scanned again for the remaining rows. The join keys must have the same types on both sides.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    key_hash = F.xxhash64(*keys).alias("_key")
    flagged = _flag_possible_matches(
        df.select("*", key_hash), "_key", lookup_df.select(key_hash)
    ).drop("_key")
    joined = flagged.where("_wanted").join(lookup_df, keys, how)
    unmatched = flagged.where("not _wanted")
    return joined.unionByName(unmatched, allowMissingColumns=True).drop("_wanted")


def _flag_possible_matches(df: DataFrame, key: str, lookup_df: DataFrame) -> DataFrame:
    entries = lookup_df.select(
        F.xxhash64(key).alias("block"), _build_key_mask(key).alias("bits")
    )
    return _probe(df, key, "_wanted", entries, MAX_FILTER_BYTES)


def _probe(
    df: DataFrame, key: str, flag_column: str, entries: DataFrame, max_bytes: int
) -> DataFrame:
    """Add `flag_column`, true if all of the key's bits are set in the bitmap of `entries`."""
    max_words = _next_power_of_two((max_bytes // 8 + 1) / 2)
    num_words = min(max_words, _next_power_of_two(entries.count() / _KEYS_PER_BLOCK))
    bitmap = materialize(_fold_into_bitmap(entries, num_words))
    word_index = _block(key, num_words)
    mask = _build_key_mask(key)
    bits = F.get("_bits", word_index.bitwiseAND(_WORDS_PER_PAGE - 1).cast("int"))
    return (
        df.withColumn("_page", word_index.bitwiseAND(-_WORDS_PER_PAGE))
        .join(F.broadcast(bitmap), "_page", "left")
        .withColumn(flag_column, bits.bitwiseAND(mask).eqNullSafe(mask))
        .drop("_page", "_bits")
    )


def _find_duplicate_blocks(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    """Return blocks that may contain a duplicate key, with a bit set per counter above one."""
    lanes = [
        _flag_counters_above_one(F.try_sum(_one_hot_lane(key, lane))) for lane in _LANES
    ]
    # Counters may overflow in a block with many rows, so keep every counter that was incremented.
    overflow_case = F.when(
        F.count("*") >= 2**_COUNTER_BITS, F.bit_or(_build_key_mask(key))
    )
    bits = overflow_case.when(F.least(*lanes) > 0, _interleave_lanes(lanes)).alias(
        "bits"
    )
    return (
        df.groupBy(_block(key, num_blocks).alias("block"))
        .agg(bits)
        .where(F.isnotnull("bits"))
    )


def _fold_into_bitmap(entries: DataFrame, num_words: int) -> DataFrame:
    """OR the blocks into a bitmap of `num_words` words, with one row per non-empty page."""
    bits_by_word = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
    word_indices = F.sequence("_page", F.col("_page") + (_WORDS_PER_PAGE - 1))
    page = F.transform(
        word_indices, lambda i: F.coalesce(F.try_element_at("known", i), F.lit(0))
    )
    return (
        entries.groupBy(F.col("block").bitwiseAND(num_words - 1).alias("word"))
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(F.col("word").bitwiseAND(-_WORDS_PER_PAGE).alias("_page"))
        .agg(bits_by_word.alias("known"))
        .select("_page", page.alias("_bits"))
    )


def _block(key: str, num_blocks: int) -> Column:
    return F.xxhash64(key).bitwiseAND(num_blocks - 1)


def _build_key_mask(key: str) -> Column:
    return _interleave_lanes([_one_hot_lane(key, lane) for lane in _LANES])


def _one_hot_lane(key: str, lane: int) -> Column:
    """Return a lane with the key's counter set to one and all others to zero."""
    hash_bits = F.xxhash64(key, F.lit(lane)).bitwiseAND(0xFFFF)
    slot = F.shiftright(hash_bits * _COUNTERS_PER_LANE, 16).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), slot * _COUNTER_BITS)


def _flag_counters_above_one(lane: Column) -> Column:
    """Map counters above one to 1, others to 0, using the high bit of `count // 2 + 127`."""
    low_bits = 0x7F * _LOWEST_COUNTER_BITS
    carried = F.shiftright(lane, 1).bitwiseAND(low_bits) + low_bits
    return F.shiftright(carried, _COUNTER_BITS - 1).bitwiseAND(_LOWEST_COUNTER_BITS)


def _interleave_lanes(lanes: list[Column]) -> Column:
    """Interleave lanes whose counters are all zero or one into a single word."""
    shifted = (F.shiftleft(lane, i) for i, lane in enumerate(lanes))
    return reduce(lambda left, right: left.bitwiseOR(right), shifted)


def _next_power_of_two(minimum: float) -> int:
    power = 1
    while power < minimum:
        power *= 2
    return power

"""Word shingles and their b-bit MinHash sketches (Li and König, 2010)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

# Pairs estimated up to this many standard deviations below the threshold are still verified.
ESTIMATE_MARGIN = 5.0

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 256
_SKETCH_SCHEMA = pa.schema(
    {
        "n_shingles": pa.int64(),
        "set_digest": pa.binary(),
        "signature": pa.binary(),
        "buckets": pa.list_(pa.int64()),
        "bucket_marks": pa.binary(),
    }
)


@dataclass(frozen=True)
class MinHash:
    """MinHash sketching parameters and the similarity threshold for near-duplicates.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `threshold_percent`. A signature stores the low `bits` of each of `permutations`
    min-hashes, and each LSH band combines `band_rows` full min-hashes. With the defaults, the false
    negative rate is about five in a million at the threshold, and below one in 10^8 at 85%.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    permutations: int = 256
    band_rows: int = 6
    bits: int = 4
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "A signature must fill 64-bit words with 1, 2, 4 or 8 bits a minimum."
            )
        if not 1 <= self.band_rows <= self.permutations or self.shingle_words < 1:
            raise ValueError(
                "A band needs some of the minima, and a shingle at least one word."
            )

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles, with A-Z lower-cased.

        Words are split on ASCII whitespace. A non-empty text shorter than a shingle yields one.
        """
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, (text or b"").lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        hashes = _combine_hashes(
            word_hashes[offset : len(word_hashes) - width + 1 + offset]
            for offset in range(width)
        )
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def are_alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether exact Jaccard similarity meets the threshold. Empty sets never match."""
        combined = np.concatenate([left, right])
        combined.sort(kind="stable")
        intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
        return (
            intersection_size > 0
            and 100 * intersection_size
            >= self.threshold_percent * (len(combined) - intersection_size)
        )

    def sketch(self, texts: DataFrame) -> DataFrame:
        """Replace binary `text` with its shingle count, set digest, `signature` and LSH `buckets`.

        `bucket_marks` holds 32 bits of each bucket. All but the count are null for an empty set.
        """
        random_values = np.random.default_rng(self.seed).integers(
            0, 2**32, self.permutations, np.uint32
        )
        multipliers = random_values | np.uint32(1)
        schema = StructType(
            [*texts.drop("text").schema, *from_arrow_schema(_SKETCH_SCHEMA)]
        )

        def sketch_batches(batches):
            for batch in filter(len, batches):
                shingle_sets = (self.shingles(text.as_py()) for text in batch["text"])
                sketch_values = zip(
                    *(
                        self._sketch_of(shingles, multipliers)
                        for shingles in shingle_sets
                    )
                )
                passthrough_columns = batch.drop_columns("text").columns
                sketch_columns = map(pa.array, sketch_values, _SKETCH_SCHEMA.types)
                yield pa.record_batch(
                    [*passthrough_columns, *sketch_columns], schema.names
                )

        return texts.mapInArrow(sketch_batches, schema)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate row-wise Jaccard similarity from signatures, corrected for random collisions."""
        diff_bits = left ^ right
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> np.uint64(1 << step)
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        match_rate = (
            1
            - np.bitwise_count(diff_bits & low_bit_mask).sum(axis=-1)
            / self.permutations
        )
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity at which a pair goes on to exact verification."""
        threshold = self.threshold_percent / 100
        collision_prob = 2.0**-self.bits
        match_rate = collision_prob + (1 - collision_prob) * threshold
        std_dev = math.sqrt(match_rate * (1 - match_rate) / self.permutations) / (
            1 - collision_prob
        )
        return threshold - ESTIMATE_MARGIN * std_dev

    def _sketch_of(self, shingles: np.ndarray, multipliers: np.ndarray) -> tuple:
        if not len(shingles):
            return 0, None, None, None, None
        hashes32 = (shingles ^ shingles >> np.uint64(32)).astype(np.uint32)[:, None]
        min_hashes = np.full(self.permutations, 2**32 - 1, np.uint32)
        for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
            permuted = hashes32[start : start + _SHINGLE_BATCH_SIZE] * multipliers
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        # Mix in higher bits: under any permutation, a product's low bits reflect only the shingle's.
        min_hashes ^= min_hashes >> np.uint32(12)

        low_bits = (
            (min_hashes % 2**self.bits).astype(np.uint64).reshape(-1, 64 // self.bits)
        )
        signature = (low_bits << np.arange(0, 64, self.bits, np.uint64)).sum(axis=1)
        num_bands = self.permutations // self.band_rows
        band_matrix = min_hashes[: num_bands * self.band_rows].reshape(
            self.band_rows, num_bands
        )
        buckets = _combine_hashes([np.arange(num_bands, dtype=np.uint64), *band_matrix])
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            signature.tobytes(),
            buckets.view(np.int64),
            buckets.astype(np.uint32).tobytes(),
        )


def _combine_hashes(arrays) -> np.ndarray:
    """Combine equal-length arrays element-wise into one array of order-sensitive hashes."""
    hashes = np.uint64(0)
    for array in arrays:
        hashes = (hashes + array) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes

"""Encode batches of text into token ids using a Hugging Face `tokenizers` file."""

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Word cache limit, at about 40 bytes per entry. When exceeded, the newest half is evicted.
MAX_REMEMBERED_WORDS = 1_000_000

_IDS = pa.list_(pa.uint32())
_WORD_BATCH_SIZE = 1024
_PUNCTUATION = ".,!?;:"
# Latin-1 letters, which stay letters under any Unicode normalization, and at most one trailing
# punctuation mark.
_PLAIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]?$"
_PROBE_TEXT = " One two,\tThree.  it's\r\n45 \x0b\x0c(six)! Été, "


class Encoder:
    """Encodes texts without adding special tokens.

    If the tokenizer ignores case and whitespace and uses an end-of-word suffix, a text's token ids
    are the concatenated ids of its words. Each distinct word is then encoded once and cached, which
    is several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([""])
        self._ids = pa.array([[]], _IDS)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab() if suffix else {}
        self._word_ends = [
            token_id for token, token_id in vocabulary.items() if token.endswith(suffix)
        ]
        probe = pa.array([_PROBE_TEXT])
        self._goes_by_word = bool(suffix) and self._by_word(probe) == self._whole(probe)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null texts yield an empty list."""
        texts = texts.fill_null("").cast(pa.string())
        ids = self._by_word(texts) if self._goes_by_word else self._whole(texts)
        # Arrow's memory pool would otherwise retain several times the memory in use.
        pa.default_memory_pool().release_unused()
        return ids

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        encodings = (encode([text.as_py()])[0] for text in texts)
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings], _IDS
        )

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        return _encode_by_word(
            texts, lambda words: _encode_by_word(_normalize_words(words), self._recall)
        )

    def _each(self, words: pa.Array) -> pa.ListArray:
        """Encode each word. Alphabetic words are encoded in batches and split at word-end tokens."""
        is_alpha = pc.utf8_is_alpha(words)
        alpha_words = words.filter(is_alpha)
        other_words = words.filter(pc.invert(is_alpha))
        batches = pa.ListArray.from_arrays(
            [*range(0, len(alpha_words), _WORD_BATCH_SIZE), len(alpha_words)],
            alpha_words,
        )
        ids = self._whole(pc.binary_join(batches, " ")).values
        offsets = np.append(0, np.flatnonzero(np.isin(ids, self._word_ends)) + 1)
        # Normalization can split a word in two, which would misalign all subsequent offsets.
        is_aligned = len(offsets) == len(alpha_words) + 1
        alpha_ids = (
            pa.ListArray.from_arrays(offsets, ids)
            if is_aligned
            else self._whole(alpha_words)
        )
        original_order = np.argsort(pc.array_sort_indices(is_alpha, order="descending"))
        return pa.concat_arrays([alpha_ids, self._whole(other_words)]).take(
            original_order
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words in the cache, encoding and caching any misses."""
        if len(self._words) > MAX_REMEMBERED_WORDS:
            retained_count = MAX_REMEMBERED_WORDS // 2
            self._words, self._ids = (
                self._words[:retained_count],
                self._ids[:retained_count],
            )
        # Look up cached words in the smaller input array to keep the hash table small.
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._each(uncached_words)])
        return self._ids.take(cache_indices)


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Apply `encode` to the distinct words in `texts` and reassemble each text's token ids."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Normalize plain words ("Word." to "word .") to reduce cardinality; leave others unchanged."""
    prefixes = pc.utf8_slice_codeunits(words, 0, -1)
    last_chars = pc.utf8_slice_codeunits(words, -1)
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
    spaced = pc.binary_join_element_wise(prefixes, last_chars, " ")
    separated = pc.if_else(
        pc.is_in(last_chars, pa.array(list(_PUNCTUATION))), spaced, words
    )
    return pc.if_else(is_plain, pc.ascii_lower(separated), words)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Return a getter for an encoder that is shared by all tasks in a worker process.

    Only the driver needs the tokenizer file. Its contents, a few megabytes, are broadcast.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        worker_cache = broadcast.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = Encoder(worker_cache["definition"])
        return worker_cache["encoder"]

    return get_encoder

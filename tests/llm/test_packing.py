"""Tests for best-two-fit packing against a naive reference, and for token id round trips."""

import itertools
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbline.llm import queries, tokens
from kerbline.llm.packing import assemble_sequences, best_two_fit, pack_documents
from tests.llm.support import table
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def pack_naively(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        free_space = capacity - sum(sequence[:-1])
        pairs = [
            pair
            for pair in itertools.combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= free_space
        ]
        if pairs:
            remaining.append(sequence.pop())
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                sequence.append(length)
                remaining.remove(length)
            remaining.sort(reverse=True)
        yield Counter(sequence)


@settings(deadline=None, max_examples=300, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 9), max_size=8))
def test_histogram_packing_matches_naive_packing(histogram):
    planned = [
        sequence
        for sequence, count in best_two_fit(histogram, 24)
        for _ in range(count)
    ]
    assert planned == list(pack_naively(Counter(histogram).elements(), 24))


def test_swapping_shortest_piece_for_a_pair_uses_fewer_sequences_than_greedy():
    assert list(best_two_fit({4: 2, 3: 4}, 10)) == [
        ({4: 1, 3: 2}, 1),
        ({4: 1, 3: 2}, 1),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 50)
    path = Path(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(0)
    parts = [
        *"aJ9.,'ΣİÉéⅣ請😀    \t\n\x0b\x1c\x85\xa0\u030c\u0958\u2000\0",
        "'s",
        "<|endoftext|>",
    ]
    encoder = tokens.Encoder(path.read_text("utf-8"))
    tokenizer = Tokenizer.from_file(str(path))
    for _ in range(10):
        texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(500)]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert encoder.encode(pa.array(["cut", *texts, None])[1:]).to_pylist() == [
            *expected,
            [],
        ]


def test_edge_case_documents_round_trip_through_packing(spark, ids_of):
    texts = [
        None,
        "",
        " ",
        "a " * 15,
        "a " * 16,
        "a " * 31,
        "Long één. " * 2000,
        "b c",
        "d " * 9,
    ]
    rows = [*enumerate(texts), (7, "b c"), (None, "no id")]
    name_collision_df = table(
        spark, "doc_id long, text string, length int", [(*row, 1) for row in rows]
    )
    pieces_df = pack_documents(
        name_collision_df, queries.resolve_tokenizer_path(), capacity=16
    )
    sequences = dict(
        collect_sorted_tuples(assemble_sequences(pieces_df), "sequence_id", "ids")
    )
    actual = Counter()
    for row in pieces_df.collect():
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")[
            row.offset : row.offset + row.length
        ]
        actual[row.doc_id, row.piece, row.start, *ids.tolist()] += 1
    assert actual == Counter(
        (doc_id, piece, 16 * piece, *ids)
        for doc_id, text in rows
        for piece, ids in enumerate(itertools.batched(ids_of(text), 16))
    )
    assert max(map(len, sequences.values())) == 4 * 16


def test_packing_query_fills_sequences_without_gaps(spark, data_dir, ids_of):
    texts = dict(
        collect_sorted_tuples(
            queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    ids = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in texts.items()}
    sequence_lengths = defaultdict(int)
    for row in (
        queries.pack_document_pieces(spark, data_dir).orderBy("offset").collect()
    ):
        piece = ids[row.doc_id][row.start : row.start + 2048]
        assert (row.length, row.ids_crc32) == (len(piece), zlib.crc32(piece))
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    total_tokens = sum(map(len, ids.values()))
    assert (
        sum(sequence_lengths.values()) == total_tokens
        and max(sequence_lengths.values()) == 2048
    )
    assert len(sequence_lengths) <= 1.005 * total_tokens / 2048 + 1

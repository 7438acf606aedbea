"""Tests for b-bit MinHash and near deduplication against a brute-force all-pairs reference."""

import itertools
import random
import re

import numpy as np
import pytest

from kerbline.llm import queries, sql
from kerbline.llm.batches import as_matrix
from kerbline.llm.minhash import MinHash
from kerbline.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from tests.llm.support import (
    documents,
    generate_random_words,
    find_connected_components,
    table,
)
from tests.support import (
    assert_same_table,
    run_sql,
    override_spark_conf,
    collect_sorted_tuples,
)


def brute_force_dedup(rows, width):
    shingles = {}
    for doc_id, text in rows:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    component_ids = find_connected_components(shingles, edges)
    return sorted(
        (node, len(shingles[node]), component_ids[node], component_ids[node] == node)
        for node in shingles
    )


def apply_random_edits(words, rng, num_edits):
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return words


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_corrected_estimates_are_unbiased(spark, bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    texts = []
    for seed in range(100):
        words = [f"{seed}-{index}" for index in range(200)]
        texts += [" ".join(words[:150]).encode(), " ".join(words[50:]).encode()]
    sketches_df = minhash.sketch(
        table(spark, "id long, text binary", enumerate(texts)).coalesce(1)
    )
    signatures = as_matrix(
        sketches_df.toArrow()["signature"].combine_chunks(), np.uint64
    )
    assert signatures.shape == (200, 4 * bits)
    assert abs(minhash.estimate(signatures[::2], signatures[1::2]).mean() - 0.5) < 0.02
    assert abs(minhash.estimate(signatures[2:], signatures[:-2]).mean()) < 0.02


def test_matches_brute_force_on_dense_clusters_chains_and_threshold_pairs(spark):
    rng = random.Random(1)
    base = generate_random_words(1, 120)
    chain = generate_random_words(2, 120)
    texts = [
        " ".join(apply_random_edits(base, rng, rng.randrange(6))) for _ in range(150)
    ]
    for _ in range(25):
        chain = apply_random_edits(chain, rng, 2)
        texts.append(" ".join(chain))
    for seed in range(10, 30):
        words = generate_random_words(seed, 104)
        texts += [" ".join(words), " ".join(words[: 84 - seed % 2])]
    long_doc = generate_random_words(3, 60_000)
    texts += [
        " ".join(long_doc),
        " ".join(apply_random_edits(long_doc, rng, 200)),
        " ".join(long_doc[:40_000]),
    ]
    texts += [
        None,
        "",
        " \t\n",
        "",
        "One two",
        "one\x0bTWO ",
        "one two three",
        "É",
        "é",
        "a\xa0b",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        marked_df = mark_near_duplicates(documents(spark, rows), block_documents=8)
    assert collect_sorted_tuples(marked_df) == brute_force_dedup(rows, width=5)


def test_ids_with_multiple_texts_are_linked_by_any_matching_pair(spark):
    rows = []
    for doc_id in range(0, 120, 2):
        similar = generate_random_words(doc_id, 104)
        dissimilar = generate_random_words(doc_id + 1, 104)
        rows += [(doc_id, similar), (doc_id + 1, similar[:86])]
        rows += [(doc_id, dissimilar), (doc_id + 1, dissimilar[:80])]
    marked_df = mark_near_duplicates(
        documents(spark, [(n, " ".join(words)) for n, words in rows])
    )
    assert collect_sorted_tuples(marked_df, "doc_id", "component_id") == sorted(
        (n, n - n % 2) for n, _ in rows
    )


def test_handles_skewed_id_with_half_of_all_texts(spark):
    texts = [" ".join(generate_random_words(seed, 40)) for seed in range(3000)]
    rows = [(0, text) for text in texts] + [
        (n, f"{text} end") for n, text in enumerate(texts, 1)
    ]
    marked_df = mark_near_duplicates(documents(spark, rows))
    assert collect_sorted_tuples(marked_df, "doc_id", "component_id") == sorted(
        (n, 0) for n, _ in rows
    )


def test_near_duplicates_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, sql.NEAR_DUPLICATES, ["documents"])
    assert_same_table(queries.find_near_duplicates(spark, data_dir).toArrow(), expected)


def test_drop_near_duplicates_keeps_one_row_per_component_with_all_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (2, "a b"),
        (3, None),
        (4, None),
        (None, "a b"),
    ]
    input_df = table(
        spark, "doc_id long, text string, kept int, id int", [(*r, 7, 8) for r in rows]
    )
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "kept", "id") == [
        (doc_id, 7, 8) for doc_id in (None, 1, 3, 4)
    ]


def test_signatures_must_align_to_64_bit_words():
    with pytest.raises(ValueError, match="64-bit"):
        MinHash(bits=3)

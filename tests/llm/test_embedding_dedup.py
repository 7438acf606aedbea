"""Tests for NN-descent and embedding deduplication against a brute-force all-pairs baseline."""

import math
from dataclasses import replace

import numpy as np
import pytest

from kerbline.llm import nn_descent
from kerbline.llm.embedding_dedup import mark_similar_vectors
from kerbline.llm.nn_descent import NNDescentConfig, RecallNotReached
from kerbline.sources.scratch import Scratch
from tests.llm.support import find_connected_components, table
from tests.support import collect_sorted_tuples

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = "vec_id", "n_links", "component_id", "kept"
DESCENT = NNDescentConfig(threshold=0.93)


def generate_cluster(rng, size, noise):
    centre = rng.standard_normal(24)
    return centre / np.linalg.norm(centre) + noise * rng.standard_normal((size, 24))


def brute_force_dedup(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    component_ids = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
        for n in range(len(unit_vectors))
    ]


def create_nodes_df(spark, vectors):
    rows = [(node_id, 0, vector) for node_id, vector in enumerate(vectors.tolist())]
    return table(spark, "node long, scope long, vector array<double>", rows)


def test_matches_brute_force_for_mixed_cluster_sizes_and_duplicates(spark):
    rng = np.random.default_rng(0)
    cluster_specs = [(150, 0.03), (120, 0.05), (30, 0.04), *[(4, 0.05)] * 40]
    vectors = np.vstack(
        [
            rng.standard_normal((500, 24)),
            *(generate_cluster(rng, *spec) for spec in cluster_specs),
        ]
    )
    vectors = rng.permutation(np.vstack([vectors, vectors[495:505].repeat(8, axis=0)]))
    labels = rng.integers(0, 2, len(vectors))
    input_df = table(
        spark,
        EMBEDDING_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )
    config = replace(DESCENT, neighbours=4, max_neighbours=32, leaf_size=32)
    marked_df = mark_similar_vectors(
        input_df, config, label_column="label", block_vectors=16
    )
    assert collect_sorted_tuples(marked_df, *RESULT_COLUMNS) == brute_force_dedup(
        vectors, labels
    )
    assert marked_df.first().recall >= 0.99


def test_bridge_edges_connect_outliers_and_dense_clusters(spark):
    def make_unit_vector(angle, axis):
        return math.cos(angle) * np.eye(24)[0] + math.sin(angle) * np.eye(24)[axis]

    # The threshold is 0.376 radians, so an outlier matches only the member rotated towards it.
    rng = np.random.default_rng(2)
    clusters = [
        make_unit_vector(angle, 1) + 0.001 * rng.standard_normal((500, 24))
        for angle in (0, 0.45)
    ]
    bridge = [make_unit_vector(0.04, 1), make_unit_vector(0.41, 1)]
    outlier_bridges = [
        make_unit_vector(angle, axis) for axis in range(2, 24) for angle in (0.04, 0.41)
    ]
    vectors = rng.permutation(np.vstack([*clusters, bridge, outlier_bridges]))
    input_df = table(
        spark,
        EMBEDDING_SCHEMA,
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())],
    )
    config = replace(DESCENT, neighbours=4, max_neighbours=8, leaf_size=8)
    expected = brute_force_dedup(vectors, np.zeros(len(vectors)))
    assert sum(is_kept for *_, is_kept in expected) == 1
    assert (
        collect_sorted_tuples(mark_similar_vectors(input_df, config), *RESULT_COLUMNS)
        == expected
    )


def test_full_neighbour_list_retains_null_cosine_edges(spark):
    edges = [(0, neighbour, None) for neighbour in range(1, 20)]
    candidates_df = table(spark, "node long, other long, cosine double", edges)
    merged_df = nn_descent._merge_neighbour_lists(
        None, candidates_df, replace(DESCENT, max_neighbours=8)
    )
    assert collect_sorted_tuples(merged_df, "node", "other", "cosine") == edges


def test_nn_descent_expands_ring_to_complete_graph(spark):
    nodes_df = create_nodes_df(
        spark, generate_cluster(np.random.default_rng(1), 20, 0.01)
    )
    ring_edges = [(node, (node + 1) % 20, 0.95, 1) for node in range(20)]
    ring_edges = table(
        spark, "node long, other long, cosine double, place int", ring_edges
    )
    assert nn_descent._estimate_recall(
        ring_edges, nodes_df, DESCENT, 0
    ) == pytest.approx(1 / 19)
    with Scratch(spark) as scratch:
        assert (
            nn_descent._run_nn_descent(ring_edges, nodes_df, DESCENT, scratch)
            .dropna()
            .count()
            == 20 * 19
        )


def test_recall_estimate_samples_until_rare_edges_are_found(spark):
    rng = np.random.default_rng(3)
    nodes_df = create_nodes_df(
        spark,
        np.vstack([generate_cluster(rng, 2, 0.01), rng.standard_normal((150, 24))]),
    )
    directed_edge_df = table(spark, "node long, other long", [(0, 1)])
    assert (
        nn_descent._estimate_recall(
            directed_edge_df, nodes_df, replace(DESCENT, audit_vectors=20), 0
        )
        == 0.5
    )


def test_full_neighbour_lists_do_not_imply_full_recall(spark):
    nodes_df = create_nodes_df(
        spark, generate_cluster(np.random.default_rng(4), 21, 0.01)
    )
    edges = [(node, (node + step) % 21) for node in range(21) for step in (3, 6)]
    edges = table(spark, "node long, other long", edges)
    config = replace(DESCENT, neighbours=2, max_neighbours=2)
    assert nn_descent._estimate_recall(edges, nodes_df, config, 0) == pytest.approx(
        2 / 20
    )
    for num_clusters, expected_recall in (1, 1.0), (3, 0.0):
        clusters_df = table(
            spark, "node long, crowd long", [(n, n % num_clusters) for n in range(21)]
        )
        assert (
            nn_descent._estimate_recall(edges, nodes_df, config, 0, clusters_df)
            == expected_recall
        )


def test_dense_cluster_does_not_mask_missing_edges_elsewhere(spark):
    rng = np.random.default_rng(5)
    nodes_df = create_nodes_df(
        spark,
        np.vstack([generate_cluster(rng, 300, 0.01), generate_cluster(rng, 2, 0.01)]),
    )
    clusters_df = table(
        spark, "node long, crowd long", [(node, 0) for node in range(300)]
    )
    directed_edge_df = table(spark, "node long, other long", [(300, 301)])
    assert (
        nn_descent._estimate_recall(directed_edge_df, nodes_df, DESCENT, 0, clusters_df)
        == 0.5
    )


def test_raises_when_target_recall_is_not_reached(spark):
    nodes_df = create_nodes_df(spark, np.eye(3))
    with Scratch(spark) as scratch, pytest.raises(RecallNotReached):
        nn_descent.build_neighbour_graph(
            nodes_df, replace(DESCENT, target_recall=1.1, max_forests=1), scratch
        )


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    rows += [(30, [1.0, 1.0], 1)] * 2 + [(31, [1e300, 1e300], 1), (None, [1.0, 1.0], 1)]
    input_df = table(
        spark, f"{EMBEDDING_SCHEMA}, kept int", [(*row, 7) for row in rows]
    )
    assert collect_sorted_tuples(
        mark_similar_vectors(input_df, DESCENT, label_column="label"), *RESULT_COLUMNS
    ) == [
        *((vec_id, 0, vec_id, True) for vec_id in [None, *range(12), 20, 21, 22]),
        *[(30, 1, 30, True), (30, 1, 30, True), (31, 1, 30, False)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_similar_vectors(table(spark, EMBEDDING_SCHEMA, []), DESCENT).collect()
        == []
    )

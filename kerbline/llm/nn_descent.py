"""Approximate cosine nearest-neighbour graph using NN-descent (Dong, Charikar and Li, 2011).

Neighbour lists are initialized from the leaves of random hyperplane trees. Each iteration then runs
a local join: a node's forward and reverse neighbours are compared pairwise, and each keeps its
nearest candidates. A link is a neighbour at or above the similarity threshold, and a list that
fills up with links doubles in capacity. Once the link count converges, an audit estimates recall
against brute force. The search repeats with a new forest until it reaches the target recall.

A crowd is a connected component in which some neighbour list overflowed; the caller counts its
links exactly. An oversized leaf is first searched in splits, which finds its crowds cheaply. Nodes
outside its largest crowd are then compared with the whole leaf, so every pair in a leaf is either
compared or in the same crowd.

Input rows have the columns (node, scope, vector). Only nodes in the same scope are compared.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.errors import KerblineError
from kerbline.llm.batches import map_groups, runs
from kerbline.llm.frames import alias_columns, tile_block_pairs
from kerbline.operators.graph import connected_components
from kerbline.operators.ranking import top_per_key
from kerbline.sources.scratch import Scratch
from kerbline.sources.values import compute_aggregates

logger = logging.getLogger(__name__)

# Target probability that every tree in a forest separates a pair at the threshold. Determines the
# number of trees, capped at _MAX_TREES.
_FOREST_MISS_PROBABILITY = 1e-4
_MAX_TREES = 32
_MAX_TREE_DEPTH = 48
# NN-descent has converged once an iteration grows the link count by at most this fraction.
_CONVERGENCE_TOLERANCE = 0.001
_LEAVES_PER_BLOCK = 4
# Successive audit samples double in size, up to this multiple of the initial size.
_MAX_SAMPLE_FACTOR = 8
_AUDIT_BATCH_PAIRS = 4_000_000
_CANDIDATE_SCHEMA = "node long, other long, cosine double"


class RecallNotReached(KerblineError):
    """Raised when the neighbour search does not reach its target recall."""


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for the NN-descent search.

    Neighbour lists start with a capacity of `neighbours` and double up to `max_neighbours`. Each
    iteration samples at most `introductions` neighbours per node in each direction. The recall
    audit hash-samples `audit_vectors` vectors from crowds and as many from outside, and compares
    them with all others. It keeps sampling each stratum until a tenth of that number have links or
    the stratum is exhausted.
    """

    threshold: float
    neighbours: int = 8
    max_neighbours: int = 128
    introductions: int = 12
    leaf_size: int = 256
    target_recall: float = 0.99
    audit_vectors: int = 1000
    max_forests: int = 20
    seed: int = 0


class NeighbourGraph(NamedTuple):
    """The `links` (node, other) in all neighbour lists and their `components` (node, component).

    Components also account for links that did not fit in a list. `crowds` (node, crowd) holds the
    members of components in which a list overflowed.
    """

    links: DataFrame
    components: DataFrame
    crowds: DataFrame
    recall: float


def build_neighbour_graph(
    nodes: DataFrame, descent: NNDescentConfig, scratch: Scratch
) -> NeighbourGraph:
    """Build the graph of materialized `nodes` to the target recall, or raise `RecallNotReached`."""
    neighbours = None
    for forest_index in range(descent.max_forests):
        leaves, oversized_leaves = _assign_leaves(nodes, descent, forest_index, scratch)
        neighbours = scratch.keep(
            _merge_neighbour_lists(
                neighbours, _compare_within_groups(leaves, descent), descent
            )
        )
        neighbours = _run_nn_descent(neighbours, nodes, descent, scratch)
        components, crowds = _find_components(neighbours, descent, scratch)
        tiles = scratch.keep(
            _tiles_for_outsiders(oversized_leaves, crowds, descent, scratch)
        )
        if not tiles.isEmpty():
            tiles = tiles.join(nodes.select("node", "vector"), "node")
            candidates = map_groups(
                tiles,
                "tile",
                partial(_find_links_within_tiles, descent),
                _CANDIDATE_SCHEMA,
            )
            neighbours = scratch.keep(
                _merge_neighbour_lists(neighbours, candidates, descent)
            )
            components, crowds = _find_components(neighbours, descent, scratch)
        links = neighbours.where(_is_link(descent))
        recall = _estimate_recall(links, nodes, descent, forest_index, crowds)
        logger.info(
            "The audit finds a recall of %.4f after %d forests.",
            recall,
            forest_index + 1,
        )
        if recall >= descent.target_recall:
            return NeighbourGraph(
                links.select("node", "other"), components, crowds, recall
            )
    raise RecallNotReached(
        f"The recall is {recall:.3f} after {descent.max_forests} forests."
    )


def normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal dimension into the rows of a matrix."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def _run_nn_descent(
    neighbours: DataFrame, nodes: DataFrame, descent: NNDescentConfig, scratch: Scratch
) -> DataFrame:
    previous_count = -1
    link_count = neighbours.where(_is_link(descent)).count()
    while link_count > previous_count * (1 + _CONVERGENCE_TOLERANCE):
        groups = _sample_neighbourhoods(neighbours, descent, draw=link_count).join(
            nodes.select("node", "vector"), "node"
        )
        neighbours = scratch.keep(
            _merge_neighbour_lists(
                neighbours, _compare_within_groups(groups, descent), descent
            )
        )
        previous_count = link_count
        link_count = neighbours.where(_is_link(descent)).count()
    return neighbours


def _sample_neighbourhoods(
    neighbours: DataFrame, descent: NNDescentConfig, draw: int
) -> DataFrame:
    """Sample each node's forward and reverse neighbours, with that node as the `group` key."""
    edges = neighbours.where(F.isnotnull("cosine"))
    forward = edges.select("node", "other", F.lit(False)).toDF(
        "group", "node", "reverse"
    )
    bidirectional = forward.union(edges.select("other", "node", F.lit(True)))
    hash_order = [F.xxhash64("group", "node", F.lit(draw))]
    sample = top_per_key(
        bidirectional, ["group", "reverse"], hash_order, descent.introductions, "place"
    )
    return sample.select("group", "node")


def _find_components(
    neighbours: DataFrame, descent: NNDescentConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the components over links and spanning edges, and crowd membership (node, crowd)."""
    edges = neighbours.where(_is_link(descent) | F.isnull("cosine")).select(
        "node", "other"
    )
    components = connected_components(edges.toDF("a", "b")).select("node", "component")
    saturated = neighbours.where(
        _is_link(descent) & (F.col("place") == descent.max_neighbours)
    )
    overflowed = scratch.keep(
        saturated.join(components, "node").select("component").distinct()
    )
    crowds = components.join(overflowed, "component").select("node", "component")
    return components, scratch.keep(crowds.toDF("node", "crowd"))


def _assign_leaves(
    nodes: DataFrame, descent: NNDescentConfig, forest_index: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return each node's leaf `group` in every tree, and the members of oversized leaves.

    An oversized leaf is split into several groups; `_tiles_for_outsiders` covers pairs across them.
    """
    depth = F.greatest(
        F.ceil(F.log2(F.col("count") / descent.leaf_size)), F.lit(0)
    ).cast("int")
    collision_prob = F.pow(1 - math.acos(descent.threshold) / math.pi, depth)
    required_trees = F.ceil(
        F.try_divide(
            F.lit(math.log(_FOREST_MISS_PROBABILITY)), F.log1p(-collision_prob)
        )
    )
    num_trees = (
        F.when(collision_prob < 1, F.least(required_trees, F.lit(_MAX_TREES)))
        .otherwise(1)
        .cast("int")
    )
    forest_params = (
        nodes.groupBy("scope")
        .count()
        .select("scope", *alias_columns(depth=depth, trees=num_trees))
    )

    @F.arrow_udf("array<long>")
    def compute_paths(vectors: pa.Array) -> pa.Array:
        return _compute_tree_paths(vectors, [descent.seed, forest_index])

    paths = F.posexplode(F.slice("paths", 1, "trees")).alias("tree", "path")
    path_prefix = F.call_function(
        "shiftright", F.col("path"), _MAX_TREE_DEPTH - F.col("depth")
    )
    assignments = scratch.keep(
        nodes.select("node", "scope", compute_paths("vector").alias("paths"))
        .join(scratch.keep(forest_params), "scope")
        .select("node", "scope", "depth", paths)
        .select(
            "node",
            F.xxhash64("scope", "tree", path_prefix, F.lit(forest_index)).alias("leaf"),
        )
    )
    num_splits = F.ceil(F.count("*") / (2 * descent.leaf_size)).alias("parts")
    oversized_leaves = scratch.keep(
        assignments.groupBy("leaf").agg(num_splits).where("parts > 1")
    )
    salt = F.pmod(F.xxhash64("node", "leaf"), "parts")
    groups = (
        assignments.join(oversized_leaves, "leaf", "left")
        .select(F.xxhash64("leaf", salt).alias("group"), "node")
        .join(nodes.select("node", "vector"), "node")
    )
    return groups, assignments.join(oversized_leaves, "leaf", "left_semi")


def _tiles_for_outsiders(
    oversized_leaves: DataFrame,
    crowds: DataFrame,
    descent: NNDescentConfig,
    scratch: Scratch,
) -> DataFrame:
    """Build tiles that pair nodes outside a leaf's largest crowd (if any) with the whole leaf."""
    members = scratch.keep(oversized_leaves.join(crowds, "node", "left"))
    crowd_size = F.when(F.isnotnull("crowd"), F.col("count")).otherwise(0)
    block_size = _LEAVES_PER_BLOCK * descent.leaf_size
    layouts = scratch.keep(
        members.groupBy("leaf", "crowd")
        .count()
        .groupBy("leaf")
        .agg(
            F.max_by("crowd", crowd_size).alias("core"),
            F.ceil(F.max(crowd_size) / block_size).alias("inner"),
            F.ceil((F.sum("count") - F.max(crowd_size)) / block_size).alias("outer"),
        )
    )
    inner_blocks = F.col("inner")
    outer_blocks = F.col("outer")
    node_hash = F.xxhash64("node")
    in_core = F.col("crowd") == F.col("core")
    block = F.when(in_core, outer_blocks + F.pmod(node_hash, inner_blocks)).otherwise(
        F.pmod(node_hash, outer_blocks)
    )
    block_members = members.join(layouts.where(outer_blocks > 0), "leaf").withColumn(
        "block", block
    )
    tiles = tile_block_pairs(
        block_members, "leaf", outer_blocks + inner_blocks, outer_blocks
    )
    crowd_id = F.coalesce("crowd", "node").alias("crowd")
    return tiles.select("tile", "block", "partner", "node", crowd_id)


def _compute_tree_paths(vectors: pa.ListArray, seed: list[int]) -> pa.ListArray:
    """Compute each vector's path in each tree, encoded as one bit per level."""
    paths = np.zeros((len(vectors), _MAX_TREES), np.int64)
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        matrix = normalize_vectors(vectors.filter(dims == dim))
        planes = np.random.default_rng(seed).standard_normal(
            (_MAX_TREES, dim, _MAX_TREE_DEPTH)
        )
        tree_paths = [
            (matrix @ tree_planes > 0) @ (1 << np.arange(_MAX_TREE_DEPTH))
            for tree_planes in planes
        ]
        paths[dims == dim] = np.transpose(tree_paths)
    return pa.array(list(paths), pa.list_(pa.int64()))


def _compare_within_groups(groups: DataFrame, descent: NNDescentConfig) -> DataFrame:
    find_nearest = partial(_find_nearest_within_groups, descent)
    return map_groups(
        groups, "group", find_nearest, "node long, other long, cosine double", ["node"]
    )


def _find_nearest_within_groups(
    descent: NNDescentConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Find each node's links and nearest neighbours per group, plus null-cosine spanning edges."""
    groups = batch["group"].to_numpy()
    nodes = batch["node"].to_numpy()
    is_first = np.append(True, (groups[1:] != groups[:-1]) | (nodes[1:] != nodes[:-1]))
    groups = groups[is_first]
    nodes = nodes[is_first]
    vectors = batch["vector"].filter(is_first)
    candidates = []
    for start, end in runs(groups):
        members = nodes[start:end]
        matrix = normalize_vectors(vectors[start:end])
        cosines = matrix @ matrix.T
        np.fill_diagonal(cosines, -np.inf)
        adjacency = cosines >= descent.threshold
        link_counts = adjacency.sum(axis=1)
        nearest = np.argsort(-cosines, axis=1)[
            :, : min(len(members) - 1, descent.max_neighbours)
        ]
        candidate_counts = np.maximum(link_counts, max(1, descent.neighbours // 2))
        rows, ranks = np.nonzero(
            np.arange(nearest.shape[1]) < candidate_counts[:, None]
        )
        cols = nearest[rows, ranks]
        candidates.append((members[rows], members[cols], cosines[rows, cols]))
        candidates.append(_build_spanning_edges(members, adjacency))
    return _to_candidate_batch(candidates)


def _find_links_within_tiles(
    descent: NNDescentConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Find each node's links to its partner block, excluding its own crowd, plus spanning edges."""
    column_names = "node", "crowd", "block", "partner"
    columns = [batch[name].to_numpy() for name in column_names]
    candidates = []
    for start, end in runs(batch["tile"].to_numpy()):
        members, crowd_ids, block_ids, partner_ids = (
            column[start:end] for column in columns
        )
        matrix = normalize_vectors(batch["vector"][start:end])
        cosines = matrix @ matrix.T
        adjacency = cosines >= descent.threshold
        adjacency &= (block_ids[:, None] == partner_ids) & (
            crowd_ids[:, None] != crowd_ids
        )
        rows, cols = np.nonzero(adjacency)
        cols = cols[np.lexsort((-cosines[rows, cols], rows))]
        # Truncation is safe: an overflowing list forms a crowd, which spanning edges keep connected.
        within_limit = (
            np.arange(len(rows)) - np.searchsorted(rows, rows) < descent.max_neighbours
        )
        rows = rows[within_limit]
        cols = cols[within_limit]
        candidates += [
            (members[rows], members[cols], cosines[rows, cols]),
            _build_spanning_edges(crowd_ids, adjacency),
        ]
    return _to_candidate_batch(candidates)


def _build_spanning_edges(
    members: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build at most one edge per member while preserving the connectivity of `adjacency`."""
    endpoints = np.flatnonzero(adjacency.any(axis=1))
    endpoints = endpoints[np.argsort(members[endpoints])]
    roots = (
        endpoints[_find_component_roots(adjacency[np.ix_(endpoints, endpoints)])]
        if len(endpoints)
        else endpoints
    )
    is_non_root = members[endpoints] != members[roots]
    return (
        members[endpoints[is_non_root]],
        members[roots[is_non_root]],
        np.full(is_non_root.sum(), np.nan),
    )


def _to_candidate_batch(candidates: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    node, other, cosine = map(np.concatenate, zip(*candidates))
    columns = {
        "node": node,
        "other": other,
        "cosine": pa.array(cosine, mask=np.isnan(cosine)),
    }
    return pa.record_batch(columns)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency))
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = min_roots[min_roots]
    return roots


def _merge_neighbour_lists(
    neighbours: DataFrame | None, candidates: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Merge in candidates, keeping each node's nearest neighbours and all its spanning edges.

    A list's capacity doubles until it exceeds the node's link count, up to `max_neighbours`.
    """
    merged = (
        candidates
        if neighbours is None
        else candidates.union(neighbours.select(candidates.columns))
    )
    # Rank each spanning edge (`tie`) in its own window partition so that it is never evicted.
    merged = merged.groupBy(
        "node", "other", F.when(F.isnull("cosine"), F.col("other")).alias("tie")
    )
    keys = ["node", "tie"]
    nearest_first = [F.desc("cosine"), F.col("other")]
    merged = merged.agg(F.max("cosine").alias("cosine"))
    ranked = top_per_key(merged, keys, nearest_first, descent.max_neighbours, "place")
    link_count = F.count_if(_is_link(descent)).over(Window.partitionBy(*keys))
    doublings = F.greatest(
        F.ceil(F.log2((link_count + 1) / descent.neighbours)), F.lit(0)
    )
    return (
        ranked.withColumn("room", descent.neighbours * F.pow(2, doublings))
        .where(F.isnotnull("tie") | (F.col("place") <= F.col("room")))
        .select("node", "other", "cosine", "place")
    )


def _estimate_recall(
    links: DataFrame,
    nodes: DataFrame,
    descent: NNDescentConfig,
    draw: int,
    crowds: DataFrame | None = None,
) -> float:
    """Estimate recall inside and outside crowds and return the lower; 1 if no true link exists."""
    if crowds is None:
        nodes = nodes.withColumn("crowd", F.lit(None).cast("long"))
    else:
        nodes = nodes.join(crowds, "node", "left")
    sample_hash = F.xxhash64("node", F.lit(descent.seed), F.lit(draw))
    audit_columns = alias_columns(
        in_crowd=F.isnotnull("crowd"),
        crowd=F.coalesce("crowd", "node"),
        lot=sample_hash,
    )
    nodes = nodes.select("node", "scope", "vector", *audit_columns)
    recall = 1.0
    for stratum in nodes.where("in_crowd"), nodes.where("not in_crowd"):
        unsampled = stratum
        sample_size = descent.audit_vectors
        linked_count = 0
        recall_sum = 0.0
        while len(probes := unsampled.orderBy("lot").limit(sample_size).toArrow()):
            probe_recall = _compute_probe_recall(probes, links, nodes, descent)
            totals = compute_aggregates(
                probe_recall, linked=F.count("share"), found=F.sum("share")
            )
            linked_count = linked_count + totals.linked
            recall_sum = recall_sum + (totals.found or 0.0)
            if linked_count >= descent.audit_vectors / 10 or len(probes) < sample_size:
                break
            unsampled = stratum.where(F.col("lot") > pc.max(probes["lot"]).as_py())
            sample_size = min(
                2 * sample_size, _MAX_SAMPLE_FACTOR * descent.audit_vectors
            )
        if linked_count:
            recall = min(recall, recall_sum / linked_count)
    return recall


def _compute_probe_recall(
    probes: pa.Table, links: DataFrame, nodes: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Compute the neighbour-list recall (`share`) of each probe that has true links.

    For a probe in a crowd, recall is 1 if all its true neighbours are in that crowd, otherwise 0.
    """
    probes = probes.sort_by("scope").combine_chunks().to_batches()[0]
    probes_by_scope = {}
    for start, end in runs(probes["scope"].to_numpy()):
        scope_probes = probes[start:end]
        ids = scope_probes["node"].to_numpy(), scope_probes["crowd"].to_numpy()
        probes_by_scope[scope_probes["scope"][0].as_py()] = *ids, normalize_vectors(
            scope_probes["vector"]
        )
    # Floating-point error can put a pair exactly at the threshold on either side of it.
    strict_threshold = descent.threshold + 1e-12

    def count_true_links(batches):
        for batch in batches:
            for scope in probes_by_scope.keys() & set(
                batch["scope"].unique().to_pylist()
            ):
                probe_ids, crowd_ids, matrix = probes_by_scope[scope]
                scope_nodes = batch.filter(pc.equal(batch["scope"], scope))
                link_counts, cross_crowd_counts = np.zeros(
                    (2, len(probe_ids)), np.int64
                )
                chunk_size = math.ceil(_AUDIT_BATCH_PAIRS / len(probe_ids))
                for start in range(0, len(scope_nodes), chunk_size):
                    chunk = scope_nodes.slice(start, chunk_size)
                    adjacency = (
                        matrix @ normalize_vectors(chunk["vector"]).T
                        >= strict_threshold
                    )
                    adjacency &= probe_ids[:, None] != chunk["node"].to_numpy()
                    link_counts += adjacency.sum(axis=1)
                    cross_crowd_counts += (
                        adjacency & (crowd_ids[:, None] != chunk["crowd"].to_numpy())
                    ).sum(axis=1)
                yield pa.record_batch(
                    {
                        "node": probe_ids,
                        "actual": link_counts,
                        "apart": cross_crowd_counts,
                    }
                )

    true_counts = nodes.mapInArrow(
        count_true_links, "node long, actual long, apart long"
    )
    probe_nodes = nodes.sparkSession.createDataFrame(
        pa.table(probes.select(["node", "in_crowd"]))
    )
    retrieved_links = links.join(F.broadcast(probe_nodes), "node").select(
        "node", "other"
    )
    crowd_recall = (F.col("apart") == 0).cast("double")
    list_recall = F.least(F.col("listed") / F.col("actual"), F.lit(1.0))
    return (
        true_counts.where("actual > 0")
        .unionByName(retrieved_links, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *alias_columns(
                actual=F.sum("actual"), apart=F.sum("apart"), listed=F.count("other")
            )
        )
        .where("actual > 0")
        .join(F.broadcast(probe_nodes), "node")
        .select(
            F.when(F.col("in_crowd"), crowd_recall)
            .otherwise(list_recall)
            .alias("share")
        )
    )


def _is_link(descent: NNDescentConfig) -> Column:
    return F.col("cosine") >= descent.threshold

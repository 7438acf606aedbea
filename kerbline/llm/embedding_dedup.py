"""Near-duplicate detection for embeddings, using connected components of an NN-descent graph.

Identical vectors are collapsed into one node. A component with an overflowed neighbour list is a
dense cluster, whose links are counted exactly instead of enumerated: vectors near its centroid are
all linked by the triangle inequality, and the rest are compared with the whole cluster in tiles
that return counts.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.batches import map_groups, runs
from kerbline.llm.frames import alias_columns, quoted_col, tile_block_pairs
from kerbline.llm.nn_descent import (
    NNDescentConfig,
    NeighbourGraph,
    build_neighbour_graph,
    normalize_vectors,
)
from kerbline.operators.ranking import first_per_key
from kerbline.sources.scratch import Scratch, materialize

BLOCK_VECTORS = 1000


def mark_similar_vectors(
    embeddings: DataFrame,
    config: NNDescentConfig,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return each row's integer id with `n_links`, `component_id`, `kept` and audited `recall`.

    Vectors are linked if their double-precision cosine similarity is at least `config.threshold`,
    their dimensions match and, if `label_column` is given, their labels match. `component_id` is
    the minimum id in the connected component, and that id is marked as kept.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or
    contains a null or non-finite value. Rows with the same id are treated as one, using the first
    valid vector in sort order, but all are returned. Other columns are ignored, and empty input
    produces empty output.
    """
    vector = quoted_col(vector_column)
    label = quoted_col(label_column) if label_column else F.lit(0)
    df = embeddings.select(
        *alias_columns(
            id=quoted_col(id_column).cast("long"), vector=vector, label=label
        )
    )
    with Scratch(embeddings.sparkSession) as scratch:
        valid = df.dropna().where(_is_finite_nonzero(F.col("vector")))
        valid = valid.select(
            "id", "vector", F.xxhash64("label", F.size("vector")).alias("scope")
        )
        deduplicated = scratch.keep(
            first_per_key(valid, ["id"], [F.col("vector"), F.col("scope")])
        )
        node_aggregates = alias_columns(node=F.min("id"), copies=F.count("*"))
        nodes = scratch.keep(
            deduplicated.groupBy("scope", "vector").agg(*node_aggregates)
        )

        graph = build_neighbour_graph(nodes, config, scratch)
        link_counts = _count_links(graph, nodes, config, block_vectors, scratch)
        assignments = (
            deduplicated.join(nodes, ["scope", "vector"])
            .select("id", "node", "copies")
            .join(graph.components, "node", "left")
            .join(scratch.keep(link_counts), "node", "left")
        )
        component = F.coalesce("component", "node", "id")
        result_columns = alias_columns(
            n_links=F.coalesce("linked", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1,
            component_id=component,
            kept=component.eqNullSafe(F.col("id")),
            recall=F.lit(graph.recall),
        )
        joined = df.select("id").join(assignments, "id", "left")
        return materialize(joined.select(F.col("id").alias(id_column), *result_columns))


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda x: x != 0)


def _count_links(
    graph: NeighbourGraph,
    nodes: DataFrame,
    config: NNDescentConfig,
    block_vectors: int,
    scratch: Scratch,
) -> DataFrame:
    """Count the vectors linked to each node as `linked`, excluding its own exact duplicates."""
    partial_counts = (
        graph.links.union(graph.links.select("other", "node"))
        .distinct()
        .join(nodes.select(F.col("node").alias("other"), "copies"), "other")
        .select("node", F.col("copies").alias("linked"))
    )
    if not graph.crowds.isEmpty():
        dense_nodes = scratch.keep(
            graph.crowds.toDF("node", "component").join(nodes, "node")
        )
        dense_counts = _count_links_in_dense_clusters(
            dense_nodes, config.threshold, block_vectors, scratch
        )
        partial_counts = partial_counts.join(dense_nodes, "node", "left_anti").union(
            dense_counts
        )
    return partial_counts.groupBy("node").agg(F.sum("linked").alias("linked"))


def _count_links_in_dense_clusters(
    dense_nodes: DataFrame, threshold: float, block_vectors: int, scratch: Scratch
) -> DataFrame:
    """Return partial counts (node, linked) that sum to each node's exact link count."""
    coordinates = dense_nodes.select(
        "component", F.posexplode("vector").alias("axis", "part")
    )
    centroids = scratch.keep(
        coordinates.groupBy("component", "axis")
        .agg(F.avg("part").alias("part"))
        .groupBy("component")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "part")))["part"].alias(
                "centre"
            )
        )
    )
    vector = F.col("vector").cast("array<double>")
    centroid = F.col("centre")
    norm_product = F.sqrt(_dot(vector, vector) * _dot(centroid, centroid))
    cos_half_angle = math.cos(math.acos(threshold) / 2)
    is_near = F.try_divide(_dot(vector, centroid), norm_product).between(
        cos_half_angle + 1e-9, 1 + 1e-9
    )
    members = dense_nodes.join(centroids, "component").select(
        "component", "node", "vector", "copies", is_near.eqNullSafe(True).alias("core")
    )
    members = scratch.keep(members)
    is_core = F.col("core")
    cluster_stats = scratch.keep(
        members.groupBy("component").agg(
            F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
            F.ceil(F.count_if(is_core) / block_vectors).alias("inner"),
            F.ceil(F.count_if(~is_core) / block_vectors).alias("outer"),
        )
    )
    members = members.join(cluster_stats, "component")
    core_blocks = F.col("inner")
    outer_blocks = F.col("outer")
    node_hash = F.xxhash64("node")
    block = F.when(is_core, outer_blocks + F.pmod(node_hash, core_blocks)).otherwise(
        F.pmod(node_hash, outer_blocks)
    )
    tiles = tile_block_pairs(
        members.withColumn("block", block),
        "component",
        outer_blocks + core_blocks,
        outer_blocks,
    )
    tiles = tiles.select("tile", "block", "partner", "node", "vector", "copies")
    core_counts = members.where(is_core).select(
        "node", F.col("core_copies") - F.col("copies")
    )
    count_tile_links = partial(_count_links_in_tiles, threshold)
    return map_groups(tiles, "tile", count_tile_links, "node long, linked long").union(
        core_counts
    )


def _count_links_in_tiles(threshold: float, batch: pa.RecordBatch) -> pa.RecordBatch:
    block, partner, copies = (
        batch[name].to_numpy() for name in ("block", "partner", "copies")
    )
    counts = []
    for start, end in runs(batch["tile"].to_numpy()):
        matrix = normalize_vectors(batch["vector"][start:end])
        adjacency = (matrix @ matrix.T >= threshold) & (
            block[start:end, None] == partner[start:end]
        )
        np.fill_diagonal(adjacency, False)
        counts.append(adjacency @ copies[start:end])
    return pa.record_batch({"node": batch["node"], "linked": np.concatenate(counts)})


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

"""Connected components and forest root finding, each in a logarithmic number of passes."""

from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.sources.scratch import Scratch, materialize

# Number of Arrow batches a task processes at once; each holds 10,000 edges by default.
BATCHES_IN_MEMORY = 200
EDGES_IN_LAST_PASS = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (a, b) with its `component` and that one's `size`.

    A component is identified by its smallest node. In each pass, every task finds the components
    of its local edges, and each node merges into the lowest-ranked node it was connected to, under
    a random ranking. This contracts the graph by a constant factor even if it is one long path
    (Bögeholz, Brand and Todor, 2020). No task needs all edges of a node, and each pass is
    materialized to truncate lineage. At least one such pass always runs. Once at most
    `EDGES_IN_LAST_PASS` edges remain, a single task processes the rest.
    """
    with Scratch(edges.sparkSession) as scratch:
        merges: list[DataFrame] = []
        edges = scratch.keep(edges.select("a", "b"))
        while not merges or edges.count() > EDGES_IN_LAST_PASS:
            rebalanced = edges.hint("rebalance", "a")
            star_edges = scratch.keep(
                _join_up_locally(rebalanced, len(merges), BATCHES_IN_MEMORY)
            )
            merge = star_edges.groupBy("node").agg(
                F.min_by("hub", "hub_rank").alias("into")
            )
            merges.append(scratch.keep(merge))
            edges = scratch.keep(_contract_edges(star_edges, merges[-1]))
        star_edges = _join_up_locally(
            edges.coalesce(1), len(merges), batches_at_once=None
        )
        merges.append(
            scratch.keep(star_edges.select("node", F.col("hub").alias("into")))
        )
        labels = reduce(
            lambda later, earlier: _compose_merges(earlier, later), reversed(merges)
        )
        aggregates = F.min("node").alias("component"), F.count("*").alias("size")
        components = scratch.keep(labels.groupBy("into").agg(*aggregates))
        return materialize(labels.join(components, "into").drop("into"))


def trace_roots(links: DataFrame, order: str = "node") -> DataFrame:
    """Add each node's `root` and `depth` to the (node, parent) links of a forest.

    Each task first traverses its local links, which works best if the `order` column sorts nodes
    close to their parents. Each pointer-jumping pass then doubles the number of partitions an
    unresolved node has traversed, and only unresolved nodes are rewritten.
    """
    scratch = Scratch(links.sparkSession)
    # Materialize first, because a global sort reads its input twice.
    local_roots = _trace_local_roots(
        scratch.keep(links).orderBy(order).select("node", "parent")
    )
    unresolved = scratch.keep(local_roots.withColumn("done", F.lit(False)))
    resolved = unresolved.limit(0)
    while not unresolved.isEmpty():
        ancestors = resolved.union(unresolved).select(
            F.col("node").alias("root"), F.struct("root", "depth", "done").alias("up")
        )
        updated = scratch.keep(
            unresolved.join(ancestors, "root", "left").select(
                "node",
                "parent",
                F.coalesce("up.root", "root").alias("root"),
                (F.col("depth") + F.coalesce("up.depth", F.lit(0))).alias("depth"),
                F.coalesce("up.done", F.lit(True)).alias("done"),
            )
        )
        resolved = resolved.union(updated.where("done"))
        unresolved = updated.where("not done")
    return resolved.drop("done")


def _trace_local_roots(links: DataFrame) -> DataFrame:
    """Add the furthest ancestor reachable via task-local links (`root`) and its distance (`depth`)."""

    def trace_partition(batches):
        while chunk := list(islice(batches, BATCHES_IN_MEMORY)):
            table = pa.Table.from_batches(chunk)
            parent_idx = (
                pc.index_in(table["parent"], table["node"]).fill_null(-1).to_numpy()
            )
            ancestor_idx = np.where(parent_idx >= 0, parent_idx, np.arange(len(table)))
            hops = (parent_idx >= 0).astype(np.int64)
            while (ancestor_idx[ancestor_idx] != ancestor_idx).any():
                hops = hops + hops[ancestor_idx]
                ancestor_idx = ancestor_idx[ancestor_idx]
            table = table.append_column("root", table["parent"].take(ancestor_idx))
            yield from table.append_column("depth", pa.array(hops + 1)).to_batches()

    node_type = links.schema["node"].dataType.simpleString()
    return links.mapInArrow(
        trace_partition,
        f"node {node_type}, parent {node_type}, root {node_type}, depth long",
    )


def _join_up_locally(
    edges: DataFrame, seed: int, batches_at_once: int | None
) -> DataFrame:
    """Reduce each task's edges to star graphs whose hub is the lowest-ranked reachable node."""

    def build_star_edges(batches):
        while chunk := list(islice(batches, batches_at_once)):
            table = pa.Table.from_batches(chunk)
            endpoints = pa.chunked_array(
                table["a"].chunks + table["b"].chunks
            ).combine_chunks()
            encoded = pc.dictionary_encode(endpoints)
            codes = encoded.indices.to_numpy()
            ranks = np.empty(len(encoded.dictionary), np.int64)
            ranks[codes] = np.concatenate([table["a_rank"], table["b_rank"]])
            rank_order = np.argsort(ranks)
            a, b = np.split(np.argsort(rank_order)[codes], 2)

            hub = np.arange(len(ranks))
            while (is_unmerged := a != b).any():
                a, b = a[is_unmerged], b[is_unmerged]
                np.minimum.at(hub, np.maximum(a, b), np.minimum(a, b))
                while (hub[hub] != hub).any():
                    hub = hub[hub]
                a, b = hub[a], hub[b]

            nodes = encoded.dictionary.take(rank_order)
            columns = [nodes, nodes.take(hub), ranks[rank_order][hub]]
            yield pa.record_batch(columns, names=["node", "hub", "hub_rank"])

    rank_columns = {
        f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(seed)) for endpoint in ("a", "b")
    }
    node_type = edges.schema["a"].dataType.simpleString()
    return edges.withColumns(rank_columns).mapInArrow(
        build_star_edges, f"node {node_type}, hub {node_type}, hub_rank long"
    )


def _contract_edges(star_edges: DataFrame, merge: DataFrame) -> DataFrame:
    """Map edge endpoints to their merged nodes, dropping self-loops and duplicate edges."""
    return (
        star_edges.join(merge.toDF("node", "a"), "node")
        .join(merge.toDF("hub", "b"), "hub")
        .where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _compose_merges(earlier: DataFrame, later: DataFrame) -> DataFrame:
    next_merge = later.toDF("into", "further")
    merged = earlier.join(next_merge, "into", "left")
    return merged.select("node", F.coalesce("further", "into").alias("into"))

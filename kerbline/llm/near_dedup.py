"""Near-duplicate detection with b-bit MinHash and locality-sensitive hashing (LSH).

1. Sketch each text without a shuffle, then deduplicate texts with identical shingle sets.
2. Group sketches that share an LSH bucket into tiles. Compare their signatures bitwise to find
   candidate pairs, and fetch only the candidates' texts.
3. Within each tile, verify pairs on the full shingle sets, skip those already connected, and
   return a spanning forest. Candidate pairs are never materialized as rows.
4. Split oversized buckets into blocks and compare within each block first, which takes linear work
   and connects most of a duplicate cluster. Then compare only the texts outside the bucket's
   largest component with all its other texts, so no candidate is missed because of bucket size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.batches import as_matrix, map_groups
from kerbline.llm.bloom import filter_possible_matches, sparse_join
from kerbline.llm.frames import (
    alias_columns,
    broadcast_if_small,
    quoted_col,
    tile_block_pairs,
    unnest_columns,
    nest_columns,
)
from kerbline.llm.minhash import MinHash
from kerbline.operators.graph import connected_components
from kerbline.operators.ranking import first_per_key
from kerbline.sources.scratch import Scratch, materialize

BLOCK_DOCUMENTS = 1000
# A longer text counts as several documents, so that a block's texts always fit into a task.
_SHINGLES_PER_DOCUMENT = 2000
# One in this many texts is also assigned to a second block, to connect an oversized bucket's blocks.
_BRIDGE_EVERY = 16
# An id can have multiple texts, so joining on the id alone would produce a many-to-many join.
_TEXT_KEY = ["id", "text_hash"]


def mark_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return the integer id, `n_shingles`, `component_id` and `kept` flag for every row.

    Documents that match under `minhash` are linked by edges, each verified on the full sets of
    hashed shingles. `component_id` is the smallest id in the connected component, and that document
    is kept. `block_documents` controls task size and does not affect the result.

    Rows with no words, a null text or a null id match nothing and are kept. Rows that share an id
    count as one document with multiple texts, and each row is returned. Other columns are ignored.
    Empty input produces empty output.
    """
    texts = documents.select(
        *alias_columns(
            id=quoted_col(id_column).cast("long"),
            text=quoted_col(text_column).cast("binary"),
        )
    ).withColumn("text_hash", F.xxhash64("text"))
    with Scratch(documents.sparkSession) as scratch:
        indexed_sketches = minhash.sketch(texts).withColumn(
            "no", F.monotonically_increasing_id()
        )
        sketches = scratch.keep(indexed_sketches)
        unique_sketches, duplicate_edges = _deduplicate_sketches(sketches, scratch)
        search = _LinkSearch(unique_sketches, texts, minhash, block_documents, scratch)
        component = F.coalesce("component", "id")
        return materialize(
            sketches.join(search.components(duplicate_edges), "id", "left").select(
                F.col("id").alias(id_column),
                "n_shingles",
                *alias_columns(
                    component_id=component, kept=component.eqNullSafe(F.col("id"))
                ),
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `mark_near_duplicates` flags as kept, with their columns unchanged.

    Rows that share an id are deduplicated, keeping the one whose text sorts first.
    """
    marked = mark_near_duplicates(documents, minhash, id_column, text_column)
    ids_to_deduplicate = materialize(
        marked.groupBy(quoted_col(id_column).alias("id"))
        .agg(F.every("kept").alias("kept"), F.count("*").alias("rows"))
        .where(~F.col("kept") | (F.col("rows") > 1))
    )
    rows = nest_columns(
        documents, id=quoted_col(id_column).cast("long"), text=quoted_col(text_column)
    )
    deduplicated = sparse_join(
        rows, ids_to_deduplicate.select("id"), ["id"], "left_anti"
    )
    repeated_ids = ids_to_deduplicate.where("kept").select("id")
    if not repeated_ids.isEmpty():
        repeated_id_rows = filter_possible_matches(rows, "id", repeated_ids).join(
            repeated_ids, "id", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            first_per_key(repeated_id_rows, ["id"], [F.asc_nulls_last("text")])
        )
    return unnest_columns(deduplicated)


def _deduplicate_sketches(
    sketches: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, and the edges (a, b) from its duplicates to it."""
    valid_sketches = sketches.dropna(subset=["id", "set_digest"])
    duplicate_groups = scratch.keep(
        valid_sketches.groupBy("set_digest")
        .agg(F.min(F.struct("id", "no")).alias("original"), F.count("*").alias("rows"))
        .where(F.col("rows") > 1)
    )
    duplicates = valid_sketches.join(duplicate_groups, "set_digest").where(
        F.col("no") != F.col("original.no")
    )
    duplicates = scratch.keep(
        duplicates.select("no", *alias_columns(a=F.col("id"), b=F.col("original.id")))
    )
    unique_sketches = sparse_join(
        valid_sketches, duplicates.select("no"), ["no"], "left_anti"
    )
    return unique_sketches, duplicates.select("a", "b")


@dataclass(frozen=True)
class _LinkSearch:
    """Finds near-duplicate edges among distinct `sketches`, fetching their `texts` as needed."""

    sketches: DataFrame
    texts: DataFrame
    minhash: MinHash
    block_documents: int
    scratch: Scratch

    def components(self, known_edges: DataFrame) -> DataFrame:
        """Return (id, component) for every document with at least one edge."""
        members = self.scratch.keep(self._bucket_members())
        edges = known_edges.union(self._links(self._tiles_within_blocks(members)))
        components = _find_components(edges)
        oversized_buckets = members.where(F.col("blocks") > 1)
        if oversized_buckets.isEmpty():
            return components
        new_edges = self._links(
            self._tiles_for_outsiders(oversized_buckets, components)
        )
        return (
            components
            if new_edges.isEmpty()
            else _find_components(new_edges.union(components))
        )

    def _bucket_members(self) -> DataFrame:
        """Return a row per sketch and band with a shared bucket, including that bucket's `blocks`.

        If several buckets contain only the same two sketches, just the first is kept.
        """
        load = F.ceil(F.col("n_shingles") / _SHINGLES_PER_DOCUMENT).alias("load")
        bands = F.posexplode("buckets").alias("band", "bucket")
        members = self.sketches.select("no", "id", load, bands)
        size = F.count("*")
        num_blocks = self._blocks_for(F.sum("load"))
        dedup_key = F.struct(
            F.min("no"), F.max("no"), F.when(size > 2, F.col("bucket"))
        )
        buckets = members.groupBy("band", "bucket").agg(
            *alias_columns(size=size, content=dedup_key, blocks=num_blocks)
        )
        shared_buckets = first_per_key(
            buckets.where("size > 1"), ["content"], [F.col("band")]
        )
        shared_buckets = self.scratch.keep(
            shared_buckets.select("band", "bucket", "blocks")
        )
        return filter_possible_matches(members, "bucket", shared_buckets).join(
            shared_buckets, ["band", "bucket"]
        )

    def _tiles_within_blocks(self, members: DataFrame) -> DataFrame:
        primary_hash, bridge_hash, sampling_hash = (
            F.xxhash64("no", "bucket", F.lit(salt)) for salt in range(3)
        )
        secondary_hash = F.when(
            sampling_hash % _BRIDGE_EVERY == 0, bridge_hash
        ).otherwise(primary_hash)
        blocks = F.array_distinct(
            F.array(F.pmod(primary_hash, "blocks"), F.pmod(secondary_hash, "blocks"))
        )
        return members.withColumn("block", F.explode(blocks)).withColumns(
            {
                "tile": F.xxhash64("bucket", "block"),
                "partner": F.col("block"),
                "component": F.col("id"),
            }
        )

    def _tiles_for_outsiders(
        self, oversized_buckets: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Build tiles that compare members outside a bucket's largest component with all others."""
        members = self.scratch.keep(
            oversized_buckets.join(
                broadcast_if_small(components), "id", "left"
            ).withColumn("component", F.coalesce("component", "id"))
        )
        layouts = self.scratch.keep(
            members.groupBy("bucket", "component")
            .agg(F.sum("load").alias("load"))
            .groupBy("bucket")
            .agg(
                F.max_by("component", "load").alias("core"),
                self._blocks_for(F.max("load")).alias("inner"),
                self._blocks_for(F.sum("load") - F.max("load")).alias("outer"),
            )
        )
        num_core_blocks = F.col("inner")
        num_outer_blocks = F.col("outer")
        row_hash = F.xxhash64("no")
        in_core = F.col("component") == F.col("core")
        block = F.when(
            in_core, num_outer_blocks + F.pmod(row_hash, num_core_blocks)
        ).otherwise(F.pmod(row_hash, num_outer_blocks))
        members_to_compare = members.join(
            broadcast_if_small(layouts.where(num_outer_blocks > 0)), "bucket"
        )
        return tile_block_pairs(
            members_to_compare.withColumn("block", block),
            "bucket",
            num_outer_blocks + num_core_blocks,
            num_outer_blocks,
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Verify the tiles' candidate pairs and return edges (a, b) that span the matches."""
        sketches = self.sketches.select("no", *_TEXT_KEY, "signature", "bucket_marks")
        tile_assignments = tiles.select(
            "tile", "block", "partner", "band", "no", "component"
        )
        tiled_sketches = tile_assignments.join(sketches, "no").drop("no")
        filter_candidates = partial(_filter_rows_with_candidates, self.minhash)
        candidates = self.scratch.keep(
            map_groups(tiled_sketches, "tile", filter_candidates, tiled_sketches.schema)
        )
        texts = filter_possible_matches(self.texts, "id", candidates).dropDuplicates(
            _TEXT_KEY
        )
        verify_candidates = partial(_build_verified_forest, self.minhash)
        forest = map_groups(
            candidates.join(texts, _TEXT_KEY),
            "tile",
            verify_candidates,
            "a long, b long",
        )
        return self.scratch.keep(forest)

    def _blocks_for(self, load: Column) -> Column:
        return F.ceil(load / self.block_documents)


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).select(F.col("node").alias("id"), "component")


def _generate_candidate_pairs(
    minhash: MinHash, tiles: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of candidate pairs, batched by the offset between the two rows.

    A pair is emitted only for the first band it shares, and is skipped if already connected.
    """
    tile, block, partner, band, component = (
        tiles[name].to_numpy()
        for name in ("tile", "block", "partner", "band", "component")
    )
    signatures = as_matrix(tiles["signature"], np.uint64)
    bucket_hashes = as_matrix(tiles["bucket_marks"], np.uint32)
    indices = np.arange(len(tile))
    tile_ends = np.searchsorted(tile, tile, side="right")
    for offset in count(1):
        indices = indices[indices + offset < tile_ends[indices]]
        if not len(indices):
            return
        paired_indices = indices + offset
        left = indices[
            (block[indices] == partner[paired_indices])
            & (component[indices] != component[paired_indices])
        ]
        estimates = minhash.estimate(signatures[left], signatures[left + offset])
        left = left[estimates >= minhash.least_estimate]
        left = left[
            (bucket_hashes[left] == bucket_hashes[left + offset]).argmax(axis=1)
            == band[left]
        ]
        yield left, left + offset


def _filter_rows_with_candidates(
    minhash: MinHash, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    has_candidate = np.zeros(len(tiles), bool)
    for left, right in _generate_candidate_pairs(minhash, tiles):
        has_candidate[left] = has_candidate[right] = True
    return tiles.filter(has_candidate)


def _build_verified_forest(minhash: MinHash, tiles: pa.RecordBatch) -> pa.RecordBatch:
    texts, ids = tiles["text"], tiles["id"].to_numpy()
    get_shingles = cache(lambda index: minhash.shingles(texts[index].as_py()))
    components = tiles["component"].to_numpy().copy()
    edges = []
    for left, right in _generate_candidate_pairs(minhash, tiles):
        is_disconnected = components[left] != components[right]
        for i, j in zip(
            left[is_disconnected].tolist(), right[is_disconnected].tolist()
        ):
            if components[i] != components[j] and minhash.are_alike(
                get_shingles(i), get_shingles(j)
            ):
                components[components == components[j]] = components[i]
                edges.append((i, j))
    endpoint_ids = ids[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.record_batch({"a": endpoint_ids[:, 0], "b": endpoint_ids[:, 1]})

"""Resample documents so that a training set matches target source weights."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.bloom import sparse_join
from kerbline.llm.frames import (
    broadcast_if_small,
    quoted_col,
    add_row_index,
    unnest_columns,
    nest_columns,
)
from kerbline.llm.rounding import pivotal_sample
from kerbline.sources.scratch import Scratch, materialize
from kerbline.sources.values import compute_aggregates


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: target `budget` times the corpus word count, up to `max_copies` per document."""

    budget: float = 1.0
    max_copies: int = 3
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add `size`, `source_size`, `target`, `taken` and `copies` to every row.

    `weights` has the columns `source` and `weight`. The budget is allocated to sources by weight,
    capped at `max_copies` times each source's size; any excess is redistributed. Each document
    gets floor(target / source_size) copies, and pivotal sampling selects those that get one more.
    A source's total `taken` words (size times copies) are then within half of one document's size
    of its target. Results are deterministic regardless of partitioning.

    Sizes are word counts, with 0 for a null text. Documents without words never get an extra copy.
    Null is treated as a regular source; sources without words or a positive weight get no copies.
    Rows with the same source, id and text are sampled together as one larger document. Output
    columns overwrite input columns with the same names. Empty input produces empty output.
    """
    sampled_words = F.col("size") * F.col("copies")
    plan = _build_plan(documents, weights, config)
    return unnest_columns(
        plan,
        "size",
        "source_size",
        "target",
        taken=sampled_words,
        copies=F.col("copies"),
    )


def apply_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Emit each row `copies` times, as computed by `plan_mix`, with its columns unchanged."""
    copy = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    return unnest_columns(
        _build_plan(documents, weights, config).withColumn("copy", copy)
    )


def build_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign weights from `cycle` round-robin to sources sorted by code point, with null last."""
    sources = documents.select(quoted_col(source_column).alias("source")).distinct()
    indexed_sources = add_row_index(sources, F.asc_nulls_last("source"), "place")
    weight = F.get(
        F.lit(list(map(float, cycle))), (F.col("place") % len(cycle)).cast("int")
    )
    return indexed_sources.select("source", weight.alias("weight"))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(
        F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")


def _build_plan(
    documents: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    text = quoted_col(config.text_column)
    rows = nest_columns(
        documents,
        group=_null_safe_key(quoted_col(config.source_column)),
        unit=F.xxhash64(quoted_col(config.id_column), text, F.lit(config.seed)),
        size=word_count(text),
    )
    base_copies = F.floor("rate")
    with Scratch(documents.sparkSession) as scratch:
        sampling_units = scratch.keep(
            rows.groupBy("group", "unit").agg(F.sum("size").alias("weight"))
        )
        targets = broadcast_if_small(
            materialize(
                _compute_source_targets(sampling_units, weights, config, scratch)
            )
        )
        candidates = (
            sampling_units.join(targets, "group")
            .withColumn("probability", F.col("rate") - base_copies)
            .where((F.col("probability") > 0) & (F.col("weight") > 0))
        )
        extra_copies = pivotal_sample(candidates, config.seed).withColumn(
            "extra", F.lit(1)
        )
    return (
        sparse_join(rows, extra_copies, ["group", "unit"], "left")
        .join(targets, "group", "left")
        .withColumn("copies", (base_copies + F.coalesce("extra", F.lit(0))).cast("int"))
    )


def _compute_source_targets(
    sampling_units: DataFrame, weights: DataFrame, config: MixConfig, scratch: Scratch
) -> DataFrame:
    """Compute each source's size, word `target` and sampling `rate` by water-filling allocation."""
    shares = weights.groupBy(_null_safe_key(F.col("source")).alias("group")).agg(
        F.sum("weight").alias("share")
    )
    sources = scratch.keep(
        sampling_units.groupBy("group")
        .agg(F.sum("weight").alias("source_size"), F.count("*").alias("group_units"))
        .join(shares, "group", "left")
        .withColumn("share", F.greatest(F.col("share").cast("double"), F.lit(0.0)))
    )
    share = F.col("share")
    capacity = F.col("source_size") * config.max_copies
    level = 0.0
    while True:
        is_capped = share * level >= capacity
        remaining_budget = F.sum("source_size") * config.budget - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_level = compute_aggregates(
            sources,
            level=F.try_divide(remaining_budget, F.sum(F.when(~is_capped, share))),
        ).level
        if next_level is None or next_level <= level:
            break
        level = next_level
    target = F.least(share * level, capacity.cast("double"))
    rate = F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0))
    return sources.withColumns({"target": target, "rate": rate}).drop("share")


def _null_safe_key(source: Column) -> Column:
    """Wrap `source` in a struct to form a null-safe join key."""
    return F.struct(source.cast("string").alias("source"))

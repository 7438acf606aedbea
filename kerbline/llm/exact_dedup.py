"""Exact deduplication that shuffles only candidate duplicates."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.bloom import MAX_FILTER_BYTES, flag_possible_duplicates
from kerbline.llm.frames import (
    ROW,
    alias_columns,
    broadcast_if_small,
    quoted_col,
    unnest_columns,
    nest_columns,
)
from kerbline.sources.scratch import materialize


def mark_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add `keep_id`, `group_size`, `kept` and the grouping key `text_sha256` to every row.

    Texts are compared after lowercasing A-Z, with null treated as empty. Exactly one row per
    group is kept: the one with the highest id, with nulls last and ties broken arbitrarily.
    The result columns replace input columns of the same name, and empty input produces empty
    output.

    A Bloom filter of at most `max_filter_bytes` lets rows known to be unique skip the shuffle.
    `documents` is scanned three times, so it must be deterministic.
    """
    marked = _compute_duplicate_groups(
        documents, id_column, text_column, max_filter_bytes
    )
    return unnest_columns(marked, "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, with their columns unchanged."""
    return unnest_columns(
        _compute_duplicate_groups(
            documents, id_column, text_column, max_filter_bytes
        ).where("kept")
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII strings use `lower`, which is much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _compute_duplicate_groups(
    documents: DataFrame, id_column: str, text_column: str, max_filter_bytes: int
) -> DataFrame:
    digest = F.sha2(lower_ascii(F.coalesce(quoted_col(text_column), F.lit(""))), 256)
    df = nest_columns(documents, id=quoted_col(id_column), text_sha256=digest)
    df = flag_possible_duplicates(df, "text_sha256", "suspect", max_filter_bytes)

    # A surrogate id breaks ties between identical rows. Materialize it so retries cannot change it.
    candidates = materialize(
        df.where("suspect").withColumn("no", F.monotonically_increasing_id())
    )
    groups = materialize(
        candidates.groupBy("text_sha256").agg(
            F.max(F.struct("id", "no")).alias("winner"), F.count("*").alias("size")
        )
    )
    joined = candidates.join(broadcast_if_small(groups), "text_sha256")
    is_kept = F.col("no") == F.col("winner.no")
    candidate_columns = alias_columns(
        keep_id=F.col("winner.id"), group_size=F.col("size"), kept=is_kept
    )
    singleton_columns = alias_columns(
        keep_id=F.col("id"), group_size=F.lit(1).cast("long"), kept=F.lit(True)
    )
    singletons = df.where(~F.col("suspect")).select(
        ROW, "text_sha256", *singleton_columns
    )
    return singletons.union(joined.select(ROW, "text_sha256", *candidate_columns))

"""Five-stage pipeline that turns raw documents into packed training sequences with `kerbline.llm`.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables, and
processes all rows of `docs`. Every stage but the last returns rows of `docs` with all columns
unchanged, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbline.llm import queries
from kerbline.llm.exact_dedup import drop_exact_duplicates
from kerbline.llm.minhash import MinHash
from kerbline.llm.mixing import apply_mix, build_cyclic_weights
from kerbline.llm.near_dedup import drop_near_duplicates
from kerbline.llm.packing import pack_documents
from kerbline.llm.toxicity import drop_toxic
from kerbline.session import configure
from kerbline.sources.scratch import Scratch, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model fitted to the corpus labels. Keep null texts."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the highest id. Null text is treated as empty."""
    configure(spark)
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per cluster at 80% shingle similarity. Texts without words are kept."""
    configure(spark)
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold_percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources, including the null source, to cyclic weights of 5, 2, 1."""
    configure(spark)
    return apply_mix(docs, build_cyclic_weights(docs, queries.SOURCE_WEIGHT_CYCLE))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its sequence, including duplicates and null texts."""
    configure(spark)
    return queries.with_checksums(
        pack_documents(docs, queries.resolve_tokenizer_path())
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet for the next."""
    *filter_stages, (_, final_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))

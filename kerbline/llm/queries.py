"""Named queries that run the corpus operators with production settings, given (spark, sf_dir).

`sf_dir` is a directory with the Parquet tables `documents`, `labels`, `pages` and `embeddings`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.embedding_dedup import mark_similar_vectors
from kerbline.llm.exact_dedup import mark_exact_duplicates
from kerbline.llm.html_extraction import extract_main_text, fit_extractor
from kerbline.llm.language_id import fit_language_model, identify_languages
from kerbline.llm.minhash import MinHash
from kerbline.llm.mixing import build_cyclic_weights, plan_mix
from kerbline.llm.near_dedup import mark_near_duplicates
from kerbline.llm.nn_descent import NNDescentConfig
from kerbline.llm.packing import pack_documents
from kerbline.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, score_toxicity
from kerbline.session import configure

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"


def find_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    marked = mark_exact_duplicates(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def find_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.8."""
    return mark_near_duplicates(
        read_table(spark, sf_dir, "documents"), MinHash(shingle_words=4)
    )


def find_similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link and cluster vectors with the same label and a cosine similarity of at least 0.93."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return mark_similar_vectors(
        embeddings, NNDescentConfig(threshold=0.93), label_column="label"
    )


def extract_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on the pages with article markup."""
    pages = read_table(spark, sf_dir, "pages")
    text_length = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(pages, fit_extractor(pages)).select(
        "page_id", "url", "text", text_length
    )


def score_document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels in the `held_out` third are excluded from training."""
    documents = read_table(spark, sf_dir, "documents")
    return score_toxicity(documents, toxicity_model(spark, sf_dir)).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def detect_document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each document's language. The `held_out` quarter is excluded from training."""
    documents = read_table(spark, sf_dir, "documents")
    is_holdout = _hash_fold(4) == 2
    predictions = identify_languages(
        documents, fit_language_model(documents.where(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def compute_source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words to sample from each document, with source weights cycling 5, 2, 1."""
    documents = read_table(spark, sf_dir, "documents")
    plan = plan_mix(documents, build_cyclic_weights(documents, SOURCE_WEIGHT_CYCLE))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def pack_document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    return with_checksums(
        pack_documents(read_table(spark, sf_dir, "documents"), resolve_tokenizer_path())
    )


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `sf_dir`."""
    return configure(spark).read.parquet(f"{sf_dir}/{name}.parquet")


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Fit the toxicity grammar on the labelled documents outside the holdout set."""
    labels = read_table(spark, sf_dir, "labels").where(~_is_toxicity_holdout())
    return fit_toxicity(read_table(spark, sf_dir, "documents"), labels)


def resolve_tokenizer_path(directory: str | None = None) -> str:
    """Return the production tokenizer's path in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with their CRC-32 checksum."""
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def _is_toxicity_holdout() -> Column:
    return _hash_fold(3) == 1


def _hash_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds

"""Tests for Bloom filter duplicate detection and exact deduplication."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from kerbline.llm import queries, sql
from kerbline.llm.bloom import flag_possible_duplicates
from kerbline.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from kerbline.llm.frames import MAX_BROADCAST_BYTES_SETTING
from tests.llm.support import documents, table
from tests.support import (
    assert_same_table,
    get_executed_plan,
    run_sql,
    override_spark_conf,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(("filter_bytes", "false_alarms"), [(1 << 20, 0.03), (8, 1.0)])
def test_bloom_filter_flags_all_duplicates_with_bounded_false_positives(
    spark, filter_bytes, false_alarms
):
    # Keys occur once, or from 2 to 41 times, which overflows a counter; one occurs 20,000 times.
    num_copies = F.when(F.col("id") == 0, 20_000).when(
        F.col("id") < 2000, 2 + F.col("id") % 40
    )
    input_df = spark.range(40_000).withColumn(
        "copy", F.explode_outer(F.sequence(F.lit(1), num_copies))
    )
    flagged_df = flag_possible_duplicates(input_df, "id", "flag", filter_bytes)
    rates_df = flagged_df.groupBy(F.col("id") < 2000).agg(
        F.avg(F.col("flag").cast("int"))
    )
    (_, false_positive_rate), (_, recall) = sorted(rates_df.collect())
    assert recall == 1 and false_positive_rate <= false_alarms


def test_query_matches_sql_without_hash_shuffle_or_python_udfs(spark, data_dir):
    result_df = queries.find_exact_duplicates(spark, data_dir)
    assert not re.search(
        "Exchange hashpartitioning|Python|Arrow", get_executed_plan(result_df)
    )
    assert_same_table(
        result_df.toArrow(), run_sql(data_dir, sql.EXACT_DUPLICATES, ["documents"])
    )


def test_handles_edge_cases_and_column_collisions_without_broadcasting_groups(spark):
    long_text = "Word " * 300_000
    texts = [
        None,
        "",
        "Été AB",
        "Été ab",
        "été ab",
        "İK",
        long_text,
        long_text.lower(),
        long_text + ".",
    ]
    rows = [
        *enumerate(texts),
        (20, "twice"),
        (20, "twice"),
        (None, "TWICE"),
        (None, "alone"),
    ]
    schema_ddl = "doc_id long, text string, kept int, row int, `a.b` int"
    with override_spark_conf(spark, {MAX_BROADCAST_BYTES_SETTING: "0"}):
        marked_df = mark_exact_duplicates(
            table(spark, schema_ddl, [(*row, 7, 8, 9) for row in rows])
        )
    assert marked_df.columns[:4] == ["doc_id", "text", "row", "a.b"]
    assert collect_sorted_tuples(
        marked_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 1, True),
        (None, 20, 3, False),
        *[(0, 1, 2, False), (1, 1, 2, True), (2, 3, 2, False), (3, 3, 2, True)],
        *[
            (4, 4, 1, True),
            (5, 5, 1, True),
            (6, 7, 2, False),
            (7, 7, 2, True),
            (8, 8, 1, True),
        ],
        *[(20, 20, 3, False), (20, 20, 3, True)],
    ]
    digest = hashlib.sha256("Été ab".encode()).hexdigest()
    assert collect_sorted_tuples(
        marked_df.where("doc_id = 2"), "text_sha256", "row"
    ) == [(digest, 8)]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []

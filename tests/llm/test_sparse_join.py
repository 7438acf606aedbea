"""Tests for joining filter results back to wide rows when the results are too large to broadcast."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbline.llm.bloom import sparse_join
from kerbline.llm.url_lists import flag_blocked_captures
from kerbline.sources.scratch import materialize
from tests.llm.support import NO_BROADCASTS, table
from tests.support import at, override_spark_conf, collect_sorted_tuples


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize(
    "verdicts",
    [[], [("a", 1, 7), ("a", 1, 8), ("b", None, 9), ("z", 5, 9)]],
    ids=["none", "some"],
)
def test_sparse_join_matches_regular_join(spark, how, verdicts):
    keys = [("a", 1), ("a", 1), ("a", 2), ("b", None), (None, 1), (None, None)]
    left_df = table(
        spark, "name string, n long, text string", [(*key, "wide") for key in keys]
    )
    verdicts = table(spark, "name string, n long, verdict int", verdicts)
    expected_df = left_df.join(verdicts, ["name", "n"], how)
    with override_spark_conf(spark, NO_BROADCASTS):
        actual_df = sparse_join(left_df, verdicts, ["name", "n"], how)
        assert actual_df.columns == expected_df.columns and collect_sorted_tuples(
            actual_df
        ) == collect_sorted_tuples(expected_df)


def test_unmatched_rows_are_not_shuffled(spark):
    left_df = materialize(spark.range(20_000, numPartitions=1))
    right_df = materialize(spark.range(0, 20_000, 20))
    with override_spark_conf(
        spark, NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = sparse_join(left_df, right_df, ["id"], "left")
        partition_sizes = Counter(joined_df.select(F.spark_partition_id()).collect())
    # Rows that bypass the shuffle stay in the single input partition.
    assert (
        partition_sizes.total() == 20_000
        and 18_500 < max(partition_sizes.values()) <= 19_000
    )


def test_flags_blocked_captures_with_broadcasts_disabled(spark):
    capture_rows = [
        (f"http://{host}.example/a", at(hour)) for host in "xy" for hour in (1, 3, 3)
    ]
    captures_df = table(
        spark, "url string, fetched_at timestamp", [*capture_rows, (None, None)]
    )
    schema = "list_name string, pattern string, action string, listed_at timestamp"
    entries_df = table(spark, schema, [("spam", "x.example", "block", at(2))])
    with override_spark_conf(spark, NO_BROADCASTS):
        flagged_rows = collect_sorted_tuples(
            flag_blocked_captures(captures_df, entries_df),
            "url",
            "fetched_at",
            "blocked",
        )
    assert [blocked for *_, blocked in flagged_rows] == [
        False,
        False,
        True,
        True,
        False,
        False,
        False,
    ]

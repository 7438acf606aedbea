"""Tests for the SCD Type 2 history, as-of enrichment and incremental updates of both."""

import pytest

from kerbline import schemas
from kerbline.errors import AmbiguousUpsert
from kerbline.jobs.incremental import update_enriched, update_history, upsert_by_day
from kerbline.jobs.refresh import repair_history
from kerbline.models.history import build_history
from kerbline.models.marts import StarSchema, enrich, build_snapshot_fact
from kerbline.sources.scratch import Scratch
from tests import awkward_data
from tests.support import (
    assert_same_rows,
    at,
    create_current_df,
    make_current_row,
    collect_dicts,
    create_df,
    create_log_df,
    make_log_row,
    collect_sorted_tuples,
)

DESCRIPTIONS = ["a", "a", None, "a", None, None, "b"]
OBSERVATIONS = [
    make_log_row(updated=n, description=text) for n, text in enumerate(DESCRIPTIONS, 1)
]


def test_change_to_null_opens_no_version_but_next_row_does(spark, any_slicing):
    history_df = build_history(
        create_log_df(spark, *OBSERVATIONS, make_log_row(updated=None, description="z"))
    )
    assert collect_sorted_tuples(
        history_df, "valid_from", "valid_to", "description", "is_current"
    ) == [
        (at(1), at(4), "a", False),
        (at(4), at(6), "a", False),
        (at(6), at(7), None, False),
        (at(7), None, "b", True),
    ]


def test_history_deduplicates_versions_by_latest_snapshot(spark):
    log_df = create_log_df(
        spark,
        make_log_row(seen=9, description="late"),
        make_log_row(seen=8, description="early"),
    )
    assert collect_sorted_tuples(build_history(log_df), "description") == [("late",)]


def test_history_tie_break_is_independent_of_input_order(spark):
    rows = [make_log_row(description="a"), make_log_row(description="b")]
    for ordered_rows in (rows, rows[::-1]):
        assert collect_sorted_tuples(
            build_history(create_log_df(spark, *ordered_rows)), "description"
        ) == [("b",)]


def test_fallback_is_per_attribute_but_flagged_per_row(spark, any_slicing):
    snapshot_rows = [
        *(make_log_row(seen=hour) for hour in (0, 1, 4, 6, 9)),
        make_log_row("Z", seen=9),
    ]
    enriched_df = enrich(
        build_snapshot_fact(create_log_df(spark, *snapshot_rows)),
        build_history(create_log_df(spark, *OBSERVATIONS)),
        create_current_df(spark, make_current_row(description="today")),
    )
    columns = [
        "incident_id",
        "snapshot_ts",
        "description_asof",
        "used_current_fallback",
    ]
    assert collect_sorted_tuples(enriched_df, *columns, "valid_from") == [
        ("A", at(0), "today", True, None),
        ("A", at(1), "a", False, at(1)),
        ("A", at(4), "a", False, at(4)),
        ("A", at(6), "today", False, at(6)),
        ("A", at(9), "b", False, at(7)),
        ("Z", at(9), None, True, None),
    ]


def test_late_arriving_version_can_remove_later_version_and_empty_its_partition(
    spark, warehouse
):
    existing_rows = [
        make_log_row(updated=1, description="a"),
        make_log_row(updated=72, description="b"),
    ]
    late_row = make_log_row(updated=30, description="b")
    table = warehouse.table("dim_incident_history")
    table.replace(build_history(create_log_df(spark, *existing_rows)))
    args = (
        table,
        create_log_df(spark, *existing_rows, late_row),
        create_log_df(spark, late_row),
        Scratch(spark),
    )

    assert collect_sorted_tuples(
        update_history(*args), "valid_from", "valid_to", "change_type"
    ) == [
        (at(1), at(30), "changed"),
        (at(30), None, "added"),
        (at(72), None, "removed"),
    ]
    assert collect_sorted_tuples(table.read(), "valid_from", "valid_to") == [
        (at(1), at(30)),
        (at(30), None),
    ]
    assert update_history(*args).isEmpty()


def test_incremental_history_matches_full_rebuild(spark, warehouse):
    rows = awkward_data.log_rows(seed=3)
    table = warehouse.table("dim_incident_history")
    for start, end in [(0, 250), (250, 420), (420, None)]:
        log_df = create_log_df(spark, *rows[:end])
        batch_df = create_log_df(spark, *rows[start:end])
        update_history(table, log_df, batch_df, Scratch(spark))
        assert_same_rows(
            collect_dicts(table.read()), collect_dicts(build_history(log_df))
        )


def test_lookback_window_is_exactly_two_days(spark, warehouse):
    table = warehouse.table("fact_snapshot_enriched")
    current_df = create_current_df(spark)
    rows = [make_log_row(seen=hour, description="old") for hour in (47.9, 48, 96)]
    update_enriched(table, StarSchema(create_log_df(spark, *rows), current_df))
    rows.append(make_log_row(updated=2, seen=120, description="new"))
    for _ in range(2):
        enriched_df = update_enriched(
            table, StarSchema(create_log_df(spark, *rows), current_df)
        )
        assert collect_sorted_tuples(
            enriched_df, "snapshot_ts", "description_asof"
        ) == [
            (at(47.9), "old"),
            (at(48), "new"),
            (at(96), "new"),
            (at(120), "new"),
        ]


def test_upsert_moves_key_across_partitions_and_rejects_duplicate_keys(
    spark, warehouse
):
    keys = ["snapshot_id", "incident_id"]
    table = warehouse.log
    table.replace(
        create_log_df(
            spark, make_log_row(seen=1, snapshot_id="s"), make_log_row("B", seen=1)
        )
    )
    moved_row = make_log_row(seen=50, snapshot_id="s")
    with pytest.raises(AmbiguousUpsert):
        upsert_by_day(table, create_log_df(spark, moved_row, moved_row), keys)
    assert collect_sorted_tuples(table.read(), "incident_id", "snapshot_ts") == [
        ("A", at(1)),
        ("B", at(1)),
    ]
    upsert_by_day(table, create_log_df(spark, moved_row), keys)
    assert collect_sorted_tuples(table.read(), "incident_id", "snapshot_ts") == [
        ("A", at(50)),
        ("B", at(1)),
    ]


def test_repair_flags_gaps_and_overlaps_and_quarantines_null_valid_from(
    spark, warehouse
):
    intervals = [(1, 2), (3, 4), (3, None), (5, 6), (6, 5), (None, 9)]
    rows = [
        {"incident_id": "A", "valid_from": at(start), "valid_to": at(end)}
        for start, end in intervals
    ]
    repaired_df = repair_history(warehouse, create_df(spark, schemas.HISTORY, rows))
    assert collect_sorted_tuples(repaired_df, "valid_from", "valid_to", "defect") == [
        (at(1), at(3), "gap"),
        (at(3), at(5), "overlap"),
        (at(5), at(6), "none"),
        (at(6), None, "gap"),
    ]
    assert collect_sorted_tuples(
        warehouse.table("quarantined_history").read(), "valid_to"
    ) == [(at(9),)]

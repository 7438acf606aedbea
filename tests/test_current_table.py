"""Tests for merging snapshots into the current table."""

import random

import pytest

from kerbline.errors import EmptyLog
from kerbline.jobs import merge
from kerbline.models.current import is_newer, get_latest_rows, reduce_merge_candidates
from tests import awkward_data
from tests.support import (
    assert_same_rows,
    at,
    create_current_df,
    make_current_row,
    collect_dicts,
    create_log_df,
    make_log_row,
    collect_sorted_tuples,
)

NOW = at(99)

# Each case is (stored row, candidate, is candidate written); rows are (update hour, snapshot hour).
GUARD_CASES = [
    (None, (1, 5), True),
    (None, (None, 5), True),
    ((1, 5), None, False),
    ((None, 5), None, False),
    ((1, 5), (2, 4), True),
    ((2, 5), (1, 6), False),
    ((2, 5), (2, 6), True),
    ((2, 5), (2, 5), False),
    ((2, None), (2, 6), False),
    ((2, 5), (None, 6), False),
    ((None, 5), (None, 4), True),
]


def merged(warehouse, stored_rows, *candidate_dfs, guard=None):
    """Seed the current table with `stored_rows`, merge each batch in order and return the table."""
    warehouse.current.replace(create_current_df(warehouse.spark, *stored_rows))
    for batch_df in candidate_dfs:
        merge.merge_candidates(warehouse, batch_df, NOW, guard)
    return warehouse.current.read()


def test_older_data_never_overwrites_newer(spark, warehouse):
    cases = {f"{i:02d}": case for i, case in enumerate(GUARD_CASES)}
    stored_rows = [
        make_current_row(key, *old) for key, (old, _, _) in cases.items() if old
    ]
    candidate_rows = [
        make_log_row(key, *new, description=None)
        for key, (_, new, _) in cases.items()
        if new
    ]
    merged_df = merged(
        warehouse, stored_rows, get_latest_rows(create_log_df(spark, *candidate_rows))
    )
    assert collect_sorted_tuples(
        merged_df, "incident_id", "description", "loaded_at"
    ) == [
        (key, None, NOW) if is_written else (key, "Stalled van", at(0))
        for key, (_, _, is_written) in cases.items()
    ]


def test_source_version_breaks_ties_lexicographically(spark):
    rows = [make_log_row(source_version=version) for version in ("v10", "v9", None)]
    assert collect_sorted_tuples(
        get_latest_rows(create_log_df(spark, *rows)), "source_version"
    ) == [("v9",)]


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    load_hours = {"untouched": 0, "not replaced": 24, "replaced": 48, "neighbour": 49}
    stored_rows = [
        make_current_row(incident_id, updated=2, loaded_at=at(h))
        for incident_id, h in load_hours.items()
    ]
    candidates_df = create_log_df(
        spark,
        make_log_row("not replaced", updated=1),
        make_log_row("replaced", updated=3),
    )
    files = merged(warehouse, stored_rows, get_latest_rows(candidates_df)).inputFiles()
    assert sorted(file.split("/")[-4:-1] for file in files) == [
        ["write=000001", "kind=replace", "loaded_date=2026-01-10"],
        ["write=000001", "kind=replace", "loaded_date=2026-01-11"],
        ["write=000002", "kind=days", "loaded_date=2026-01-12"],
        ["write=000002", "kind=days", "loaded_date=2026-01-14"],
    ]


def test_bulk_merge_matches_sequential_merges(spark, warehouse):
    rng = random.Random(1)
    snapshot_hours = {"a": 5, "b": 5, "c": 6, "d": 7, "e": 7}
    rows = [
        make_log_row(
            str(key), rng.choice([None, None, 1, 2]), hour, snapshot_id=snapshot_id
        )
        | {"source_version": str(rng.random())}
        for snapshot_id, hour in snapshot_hours.items()
        for key in rng.choices(range(150), k=100)
    ]
    stored_rows = [
        make_current_row(str(key), rng.choice([None, 1, 2]), rng.choice([None, 5, 6]))
        for key in range(100)
    ]
    log_df = create_log_df(spark, *rows)
    snapshot_dfs = [
        get_latest_rows(log_df.where(log_df.snapshot_id == snapshot_id))
        for snapshot_id in snapshot_hours
    ]
    expected = collect_dicts(merged(warehouse, stored_rows, *snapshot_dfs))
    assert_same_rows(
        collect_dicts(merged(warehouse, stored_rows, reduce_merge_candidates(log_df))),
        expected,
    )


def test_out_of_order_merges_match_full_rebuild(spark, warehouse):
    rows = awkward_data.log_rows()
    batch_dfs = [
        get_latest_rows(create_log_df(spark, *batch))
        for batch in (rows[300:], rows[:200], rows[99:350])
    ]
    merged_df = merged(warehouse, [], *batch_dfs, guard=is_newer()).drop("loaded_at")
    assert_same_rows(
        collect_dicts(merged_df),
        collect_dicts(get_latest_rows(create_log_df(spark, *rows))),
    )


def test_merge_uses_given_snapshot_or_defaults_to_latest(spark, warehouse):
    with pytest.raises(EmptyLog):
        merge.merge_single_snapshot(warehouse)
    warehouse.log.append(
        create_log_df(
            spark,
            make_log_row("old", seen=1, snapshot_id="z"),
            make_log_row("tied", seen=2, snapshot_id="a"),
            make_log_row("newest", seen=2, snapshot_id="b"),
        )
    )
    assert collect_sorted_tuples(
        merge.merge_single_snapshot(warehouse), "incident_id"
    ) == [("newest",)]
    assert collect_sorted_tuples(
        merge.merge_single_snapshot(warehouse, "z"), "incident_id"
    ) == [("newest",), ("old",)]


@pytest.mark.parametrize(
    "job", [merge.merge_single_snapshot, merge.merge_pending, merge.rebuild]
)
def test_merge_is_idempotent(spark, warehouse, job):
    warehouse.log.append(create_log_df(spark, *awkward_data.log_rows()))
    first_run_rows = collect_dicts(job(warehouse, loaded_at=NOW))
    assert_same_rows(collect_dicts(job(warehouse, loaded_at=NOW)), first_run_rows)

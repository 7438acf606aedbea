"""Tests for the physical plan properties that let queries scale to large tables."""

import re
import time
from dataclasses import replace

import pytest

from kerbline.jobs.incremental import get_lookback_batch
from kerbline.jobs.merge import merge_single_snapshot
from kerbline.jobs.warehouse import Warehouse
from kerbline.models.current import KEY, is_update, get_latest_rows
from kerbline.models.extracts import Extract
from kerbline.models.history import build_history
from kerbline.models.marts import StarSchema, build_location_dimension
from kerbline.models.snapshots import get_snapshot_rows
from kerbline.operators.hot_keys import MAX_SLICES
from kerbline.operators.upsert import upsert, select_rows_to_upsert
from kerbline.plans import cleansing, current_state, dashboards, landing
from kerbline.sources.dataset import Dataset
from tests.support import (
    at,
    create_current_df,
    make_current_row,
    get_scanned_partitions,
    create_log_df,
    make_log_row,
    get_executed_plan,
    override_spark_conf,
    collect_sorted_tuples,
)


@pytest.fixture
def data(spark, data_dir):
    return Dataset(spark, data_dir)


def get_shuffle_keys(plan):
    return re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    )


def test_history_and_enrichment_each_add_one_shuffle(data):
    star = StarSchema(data.log, data.current)
    assert get_shuffle_keys(get_executed_plan(star.dim_incident_history)) == [
        "incident_id"
    ]
    enrichment_plan = get_executed_plan(star.fact_snapshot_enriched)
    assert (
        get_shuffle_keys(enrichment_plan) == ["incident_id"] * 2
        and "Join" not in enrichment_plan
    )


def test_hot_incidents_are_shuffled_by_slice(data, tiny_slices):
    assert "incident_id, _slice" in get_shuffle_keys(
        get_executed_plan(build_history(data.log))
    )
    enrichment_plan = get_executed_plan(
        StarSchema(data.log, data.current).fact_snapshot_enriched
    )
    assert get_shuffle_keys(enrichment_plan)[0] == "incident_id, _slice"


def test_planning_time_is_bounded_at_max_slices(data, tiny_slices):
    star = StarSchema(data.log, data.current)
    star.hot_incidents = replace(star.hot_incidents, most_cuts=MAX_SLICES)
    start_time = time.monotonic()
    get_executed_plan(star.fact_snapshot_enriched)
    # Planning takes a few seconds, but would take minutes if the slice boundary search were nested.
    assert time.monotonic() - start_time < 60


def test_latest_rows_applies_partial_window_limit_before_shuffle(data):
    _, before_shuffle = get_executed_plan(get_latest_rows(data.log)).split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


def test_small_upsert_does_not_shuffle_current_table(spark, data):
    updates_df = create_current_df(spark, make_current_row())
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        plan = get_executed_plan(
            select_rows_to_upsert(data.current, updates_df, KEY, is_update())
        )
        assert (
            re.search(r"BroadcastHashJoin .* LeftSemi", plan)
            and "description:" not in plan
        )
        assert (
            get_shuffle_keys(get_executed_plan(upsert(data.current, updates_df, KEY)))
            == []
        )


def test_filters_and_projections_are_pushed_down(data):
    extract_df = Extract.updated_since("2026-02-15").take(data.records)
    assert "GreaterThanOrEqual(sys_updated_at,2026-02-14)" in get_executed_plan(
        extract_df
    )
    assert "EqualTo(snapshot_id,wanted)" in get_executed_plan(
        get_snapshot_rows(data.log, "wanted")
    )
    read_schema = "ReadSchema: struct<quadrant:string,longitude:double,latitude:double>"
    assert read_schema in get_executed_plan(build_location_dimension(data.current))


def test_stored_log_reads_prune_date_partitions(spark, warehouse, tmp_path):
    multi_day_snapshot = [
        make_log_row("A", 50, 50, snapshot_id="z"),
        make_log_row("B", 220, 220, snapshot_id="z"),
    ]
    daily_rows = [make_log_row("C", 24 * day, 24 * day) for day in range(10)]
    warehouse.log.append(create_log_df(spark, *daily_rows, *multi_day_snapshot))
    dataset = warehouse.as_dataset(Dataset(spark, tmp_path))
    for log in (warehouse.log, Warehouse.over(dataset).log):
        reads_by_days = {
            (2, 9): get_snapshot_rows(log),
            (2, 8, 9): get_lookback_batch(log, at(24 * 8)).facts,
            (7, 8, 9): log.read_updated_since(at(24 * 7)),
        }
        for days, df in reads_by_days.items():
            assert get_scanned_partitions(df) == [
                str(at(24 * day).date()) for day in days
            ]
            assert re.search(
                r"PartitionFilters: \[[^\]]*snapshot_date", get_executed_plan(df)
            )
        assert [df.count() for df in reads_by_days.values()] == [2, 3, 4]
    assert (
        len(get_scanned_partitions(current_state.latest_per_key(spark, dataset))) == 2
    )
    assert collect_sorted_tuples(merge_single_snapshot(warehouse), "incident_id") == [
        ("A",),
        ("B",),
    ]


@pytest.mark.parametrize(
    "query",
    [
        cleansing.reject_invalid_records,
        landing.audit_landed_files,
        dashboards.nearby_incident_pairs,
        dashboards.open_incidents_by_hour,
        dashboards.daily_area_trend,
        dashboards.asof_versus_current,
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, data_dir, query):
    assert not re.search(
        "Python|InArrow|NestedLoop|Cartesian", get_executed_plan(query(spark, data_dir))
    )

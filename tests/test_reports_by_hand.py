"""Tests for reports on small datasets, using hand-computed expected results instead of reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from kerbline.clock import to_utc
from kerbline.plans import named_queries
from kerbline.sources.dataset import SCHEMAS
from tests.support import (
    at,
    make_current_row,
    make_log_row,
    make_raw_record,
    collect_sorted_tuples,
    write_parquet,
)

CELL = "NW_46_-31"
# Hours are offsets from Saturday 10 January; hour 1000 is on 20 February, after the last mart build.
TABLES = {
    "bronze_incidents": [
        make_log_row("A", 1, 10, snapshot_id="s1", description="crash"),
        make_log_row("B", None, 10, snapshot_id="s1"),
        make_log_row("A", 1, 34, snapshot_id="s2", description="crash"),
        make_log_row(
            "A", 200, 130, snapshot_id="s3", description="clear", latitude=46.01
        ),
        make_log_row("A", 20, 1000, snapshot_id="s4", description="towing"),
    ],
    "silver_incidents": [
        make_current_row("A", 1, description="crash"),
        make_current_row(
            "C", 5, incident_info=" MILL  road near Ash Way", start_ts=at(49), count=3
        ),
        make_current_row(
            "D", 5, incident_info="Ash Way and Mill Road", quadrant="xx", count=None
        ),
    ],
    "source_records": [
        make_raw_record(id="A", record_no=1, sys_updated_at=at(200).isoformat()),
        make_raw_record(id="C", record_no=2, sys_updated_at=at(2).isoformat()),
        make_raw_record(id="E", record_no=3, sys_updated_at=None, count="many"),
    ],
    "snapshot_runs": [
        make_log_row(seen=hour, snapshot_id=name) | {"since_ts": at(hour - 24)}
        for name, hour in {
            "s1": 10,
            "s2": 34,
            "failed": 58,
            "s3": 130,
            "s4": 1000,
        }.items()
    ],
    "landed_runs": [
        {"run_id": name, "started_at": at(9), "page_size": 2, "max_pages": 1}
        for name in "pq"
    ],
    "landed_pages": [
        {
            "run_id": "p",
            "page_number": 1,
            "body": '[{"id":1.50,"ward":null},{"id":1.5}]',
        },
        {"run_id": "q", "page_number": 1, "body": "<html>"},
    ],
}

# Query name -> (columns to compare, all expected rows).
EXPECTED = {
    "state_as_of": (
        "incident_id description valid_from known_description restated",
        [("A", "towing", at(20), "crash", True)],
    ),
    "field_change_log": (
        "source_updated_at previous_updated_at changed_fields",
        [(at(20), at(1), "description"), (at(200), at(20), "description,latitude")],
    ),
    "lookback_slice": ("snapshot_id incident_id", [("s3", "A"), ("s4", "A")]),
    "enriched_drift": (
        "snapshot_id incident_id attributes_stale period_stale flag_stale",
        [("s1", "A", False, True, False), ("s2", "A", True, True, False)],
    ),
    "reconcile_current_with_log": (
        "incident_id finding",
        [
            ("A", "behind"),
            ("B", "missing_in_current"),
            *((n, "missing_in_log") for n in "CD"),
        ],
    ),
    "reconcile_source_with_current": (
        "incident_id finding",
        [("A", "outdated"), ("C", "ahead"), ("D", "withdrawn"), ("E", "not_loaded")],
    ),
    "merge_outcomes": (
        "snapshot_id inserted replaced ignored",
        [("s1", 2, 0, 0), ("s2", 0, 1, 0), ("s3", 0, 1, 0), ("s4", 0, 0, 1)],
    ),
    "snapshot_novelty": (
        "snapshot_id versions new_versions out_of_order_versions undated_rows",
        [
            ("s1", 1, 1, 0, 1),
            ("s2", 1, 0, 0, 0),
            ("s3", 1, 1, 0, 0),
            ("s4", 1, 1, 1, 0),
        ],
    ),
    "run_windows": (
        "snapshot_id window_start records",
        [
            ("failed", to_utc("2026-01-10T23:55"), 1),
            ("s1", to_utc("2026-01-08T23:55"), 2),
            ("s2", to_utc("2026-01-09T23:55"), 2),
            ("s3", to_utc("2026-01-13T23:55"), 1),
            ("s4", to_utc("2026-02-18T23:55"), 0),
        ],
    ),
    "late_arrivals": (
        "snapshot_id rows_loaded late_rows future_rows max_late_seconds",
        [
            ("failed", 0, 0, 0, None),
            ("s1", 2, 0, 0, None),
            ("s2", 1, 1, 0, 9 * 3600),
            ("s3", 1, 0, 1, None),
            ("s4", 1, 1, 0, 956 * 3600),
        ],
    ),
    "missed_run_gaps": (
        "first_day last_day day_count attempts",
        [
            (date(2026, 1, 12), date(2026, 1, 14), 3, 1),
            (at(144).date(), at(960).date(), 35, 0),
        ],
    ),
    "batch_summary": (
        "run_id page_count records distinct_incidents hit_page_limit",
        [("p", 1, 2, 2, True), ("q", 0, 0, 0, False)],
    ),
    "page_schema_drift": (
        "member_name json_type records runs expected",
        [("id", "number", 2, 1, True), ("ward", "null", 1, 1, False)],
    ),
    "fault_trend": (
        "start_month field records share",
        [("2026-01", "count", 1, 1 / 3)],
    ),
    "incident_moves": ("incident_id source_updated_at", [("A", at(200))]),
    "daily_area_trend": (
        "area start_day incidents total_count mean_7d",
        [
            ("NW", date(2026, 1, 10), 1, 1, 1.0),
            ("NW", date(2026, 1, 11), 0, 0, 1 / 2),
            ("NW", date(2026, 1, 12), 1, 3, 2 / 3),
            ("OTHER", date(2026, 1, 10), 1, 0, 1.0),
            ("OTHER", date(2026, 1, 11), 0, 0, 1 / 2),
            ("OTHER", date(2026, 1, 12), 0, 0, 1 / 3),
        ],
    ),
    "hour_of_week_profile": (
        "area iso_weekday start_hour incidents area_share",
        [("NW", 1, 1, 1, 0.5), ("NW", 6, 0, 1, 0.5), ("OTHER", 6, 0, 1, 1.0)],
    ),
    "monthly_area_summary": (
        "start_month area incidents total_count locations",
        [
            (month, *metrics)
            for month in ("2026-01", "ALL")
            for metrics in [("ALL", 3, 4, 2), ("NW", 2, 4, 1), ("OTHER", 1, 0, 1)]
        ],
    ),
    "top_locations": (
        "start_month place location_key incidents",
        [("2026-01", 1, CELL, 2)],
    ),
    "road_ranking": (
        "road incidents last_start_ts place",
        [("ash way", 1, at(0), 2), ("mill road", 2, at(49), 1)],
    ),
    "description_transitions": (
        "from_description to_description transitions mean_seconds",
        [("crash", "towing", 1, 19 * 3600), ("towing", "clear", 1, 180 * 3600)],
    ),
}


def write_tables(dataset_dir, tables):
    for name, schema in SCHEMAS.items():
        write_parquet(dataset_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(dataset_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    dataset_dir = write_tables(tmp_path_factory.mktemp("few"), TABLES)
    queries = named_queries()

    def run_query(name):
        return collect_sorted_tuples(
            queries[name](spark, dataset_dir), *EXPECTED[name][0].split()
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert results[name].result() == EXPECTED[name][1]


def test_null_trend_compares_daily_null_rate_with_prior_days(spark, tmp_path):
    trend_df = named_queries()["null_trend"](spark, write_tables(tmp_path, TABLES))
    updated_at_df = trend_df.where("column_name = 'source_updated_at'")
    null_rates = [
        row[1:]
        for row in collect_sorted_tuples(
            updated_at_df, "snapshot_day", "null_share", "usual_share"
        )
    ]
    assert null_rates == [(1 / 2, None), (0, 1 / 2), (0, 1 / 3), (0, 1 / 4)]


def test_volume_anomaly_baseline_is_median_of_at_least_seven_days(spark, tmp_path):
    daily_counts = [4, 4, 4, 4, 5, 5, 5, 9, 2, 8]
    log_rows = [
        make_log_row(seen=24 * day)
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    dataset_dir = write_tables(tmp_path, {"bronze_incidents": log_rows})
    anomalies_df = named_queries()["run_volume_anomalies"](spark, dataset_dir)
    actual = [
        row[1:]
        for row in collect_sorted_tuples(
            anomalies_df, "snapshot_day", "baseline", "verdict"
        )
    ]
    assert actual == [(None, "unknown")] * 7 + [
        (4, "high"),
        (4.5, "low"),
        (4, "normal"),
    ]


def test_lookback_slice_deduplicates_facts(spark, tmp_path):
    log_rows = [
        make_log_row(seen=10),
        *(make_log_row(updated=hour, seen=100) for hour in (1, 2, 2)),
    ]
    dataset_dir = write_tables(tmp_path, {"bronze_incidents": log_rows})
    facts_df = named_queries()["lookback_slice"](spark, dataset_dir)
    assert collect_sorted_tuples(facts_df, "snapshot_ts", "source_updated_at") == [
        (at(100), at(2))
    ]

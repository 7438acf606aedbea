"""Tests for mart builds and data quality checks, covering a pass and a failure for every check."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from kerbline.jobs import refresh
from kerbline.jobs.warehouse import MARTS
from kerbline.models.marts import StarSchema, summarize_runs, build_snapshot_fact
from kerbline.quality import details, rules
from kerbline.quality.suite import check_report
from tests.support import (
    at,
    create_current_df,
    make_current_row,
    collect_dicts,
    create_df,
    create_log_df,
    make_log_row,
    collect_sorted_tuples,
)


def failures(report_df):
    return collect_sorted_tuples(
        report_df.where(~F.col("passed")), "model", "check_name"
    )


def test_checks_pass_on_valid_tables_and_fail_on_corrupted_tables(spark):
    star = StarSchema(
        create_log_df(spark, make_log_row()),
        create_current_df(spark, make_current_row()),
    )
    assert failures(check_report(star, at(12))) == []

    default_invalid_row = {
        "incident_id": "stray",
        "location_key": "nowhere",
        "used_current_fallback": True,
        "valid_from": at(1),
        "valid_to": at(1),
    }
    invalid_row_by_model = {"dim_incident": {}, "dim_location": {"quadrant": "XX"}}
    tables = {model: getattr(star, model) for model in rules.REQUIRED_COLUMNS}
    for model, df in tables.items():
        rows = [
            *collect_dicts(df) * 2,
            {},
            invalid_row_by_model.get(model, default_invalid_row),
        ]
        setattr(star, model, create_df(spark, df.schema.toNullable(), rows))
    report = collect_dicts(check_report(star, at(100)))
    assert len(report) == 44
    assert [row["check_name"] for row in report if row["passed"]] == [
        "latest_day_volume"
    ]


def test_empty_tables_fail_only_the_volume_check(spark):
    report_df = check_report(
        StarSchema(create_log_df(spark), create_current_df(spark)), at(0)
    )
    assert failures(report_df) == [("fact_incident_snapshot", "latest_day_volume")]


@pytest.mark.parametrize(("fallbacks", "passed"), [(1, True), (2, False)])
def test_fallback_rate_allows_up_to_five_percent(spark, fallbacks, passed):
    enriched_df = spark.range(20).select(
        (F.col("id") < fallbacks).alias("used_current_fallback")
    )
    assert collect_sorted_tuples(details.fallback_rate(enriched_df)) == [
        (20, fallbacks, fallbacks / 20, passed)
    ]


def test_data_is_fresh_for_exactly_36_hours(spark):
    log_df = create_log_df(spark, make_log_row(seen=0))
    check_times = [at(36), at(36) + timedelta(microseconds=1)]
    freshness_df = details.freshness(
        build_snapshot_fact(log_df), summarize_runs(log_df, at(0)), check_times
    )
    assert collect_sorted_tuples(
        freshness_df, "checked_at", "freshness_passed", "recent_runs_passed"
    ) == [
        (check_times[0], True, True),
        (check_times[1], False, False),
    ]


def test_refresh_builds_and_checks_only_selected_marts(spark, warehouse):
    warehouse.current.replace(create_current_df(spark, make_current_row(quadrant="xx")))
    result = refresh.refresh(warehouse, ["dim_location"])
    assert (
        result.failures == ("dim_location.accepted_values(quadrant)",)
        and not result.passed
    )
    assert [name for name in MARTS if warehouse.table(name).exists()] == [
        "dim_location"
    ]
    assert warehouse.table("dim_location").read().count() == 1
    assert warehouse.table("check_report").read().count() == 4
    with pytest.raises(ValueError, match="dim_weather"):
        refresh.refresh(warehouse, ["dim_weather"])


def test_build_marts_upserts_enriched_fact_unless_full_refresh(spark, warehouse):
    def build_and_get_descriptions(**options):
        enriched_df = refresh.build_marts(warehouse, **options).fact_snapshot_enriched
        return [
            text
            for _, text in collect_sorted_tuples(
                enriched_df, "snapshot_ts", "description_asof"
            )
        ]

    warehouse.log.append(
        create_log_df(
            spark, *(make_log_row(seen=h, description="old") for h in (5, 100))
        )
    )
    assert build_and_get_descriptions() == ["old", "old"]
    warehouse.log.append(
        create_log_df(spark, make_log_row(updated=2, seen=120, description="new"))
    )
    assert build_and_get_descriptions() == ["old", "new", "new"]
    assert build_and_get_descriptions(full_refresh=True) == ["new", "new", "new"]

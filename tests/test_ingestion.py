"""Tests for the table writes and failure modes of pulls, backfills and scheduled jobs."""

import json
import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from kerbline import errors, schemas
from kerbline.clock import month_range, to_utc
from kerbline.jobs import bulk, ingest, scheduled
from kerbline.models.extracts import Extract, PageLimit
from kerbline.models.watermarks import advance, get_watermark
from kerbline.sources.values import create_local_df
from tests.support import (
    at,
    make_raw_record,
    create_source_records_df,
    collect_sorted_tuples,
)


def make_updated_record(incident_id, hour, **fields):
    return make_raw_record(
        id=incident_id, sys_updated_at=at(hour).isoformat(), **fields
    )


def store_watermark(warehouse, hour):
    rows = [("road_feed", at(hour), at(0)), ("other_feed", at(-1), at(0))]
    warehouse.watermarks.replace(
        create_local_df(warehouse.spark, rows, schemas.WATERMARKS)
    )


def state(warehouse):
    """Return the log row count, the current table row count and the watermark."""
    watermark = get_watermark(warehouse.watermarks.read())
    return warehouse.log.read().count(), warehouse.current.read().count(), watermark


def test_pull_overlaps_watermark_by_five_minutes(spark, warehouse):
    store_watermark(warehouse, 12)
    source_df = create_source_records_df(
        spark,
        *(make_updated_record(f"{hour}", hour) for hour in (11.9, 12 - 5 / 60, 13)),
    )
    summary = ingest.pull(warehouse, source_df, started_at=at(24))
    assert re.fullmatch(
        r"20260111000000_daily_incremental_[a-z0-9]{6}", summary.snapshot_id
    )
    assert (summary.rows_written, summary.rows_loaded, summary.merged) == (2, 2, True)
    assert (summary.watermark_before, summary.watermark_after) == (
        at(12 - 5 / 60),
        at(13),
    )
    assert state(warehouse) == (2, 2, at(13))
    assert get_watermark(warehouse.watermarks.read(), "other_feed") == at(-1)


@pytest.mark.parametrize(("allow_rewind", "mark"), [(True, 2), (False, 12)])
def test_explicit_since_has_no_overlap_and_can_rewind_watermark(
    spark, warehouse, allow_rewind, mark
):
    store_watermark(warehouse, 12)
    source_df = create_source_records_df(
        spark, *(make_updated_record(f"{hour}", hour) for hour in (0.99, 1, 2, 3))
    )
    ingest.pull(
        warehouse,
        source_df,
        since=at(1),
        limit=PageLimit(1, 2),
        allow_rewind=allow_rewind,
    )
    assert collect_sorted_tuples(warehouse.log.read(), "incident_id") == [
        ("1",),
        ("2",),
    ]
    assert state(warehouse)[2] == at(mark)


@pytest.mark.parametrize(
    ("load", "after"), [(False, (0, 0, None)), (True, (1, 0, at(2)))]
)
def test_pull_respects_load_and_merge_flags(spark, warehouse, load, after):
    source_df = create_source_records_df(spark, make_updated_record("A", 2))
    summary = ingest.pull(warehouse, source_df, since=at(0), load=load, merge=False)
    assert (summary.rows_written, summary.watermark_after) == (1, at(2))
    assert state(warehouse) == after


def test_failed_and_empty_runs_write_no_tables(spark, warehouse):
    source_df = create_source_records_df(
        spark,
        make_updated_record("good", 2),
        make_updated_record("bad", 1, count="two"),
    )
    with pytest.raises(errors.RunRefused):
        ingest.pull(warehouse, source_df, since=at(2), load=False, merge=True)
    with pytest.raises(errors.MissingWatermark):
        ingest.pull(warehouse, source_df)
    with pytest.raises(errors.InvalidRecords, match="1 of 2 .* count"):
        ingest.pull(warehouse, source_df, since=at(0))
    with pytest.raises(errors.EmptyBackfill):
        ingest.backfill(warehouse, source_df, "2025-06")
    assert ingest.pull(warehouse, source_df, since=at(3)).rows_written == 0
    assert not any(
        t.exists() for t in (warehouse.log, warehouse.current, warehouse.watermarks)
    )


def test_landed_files_preserve_nulls_unicode_and_microseconds(
    spark, warehouse, tmp_path
):
    text = 'Détour "fléché"\r\n请绕行'
    options = {
        "since": at(0),
        "out": str(tmp_path / "out"),
        "load": False,
        "merge": False,
    }
    ingest.pull(
        warehouse,
        create_source_records_df(spark, make_updated_record("earlier", 1)),
        **options,
    )
    record = make_updated_record(
        "A", 1, description=text, start_dt="2026-01-10T01:00:00.000001+01:00"
    )
    summary = ingest.pull(warehouse, create_source_records_df(spark, record), **options)

    files = Path(urlparse(summary.output_path).path).glob("*.json")
    (line,) = "".join(file.read_text(encoding="utf-8") for file in files).splitlines()
    assert list(json.loads(line)) == schemas.LOG.names
    assert "请绕行" in line and '"2026-01-10T00:00:00.000001Z"' in line
    landed_df = warehouse.landing("", options["out"]).read()
    assert collect_sorted_tuples(
        landed_df, "incident_id", "description", "modified_ts"
    ) == [("A", text, None)]


def test_summary_reports_distinct_incidents_and_page_limit_truncation(spark, warehouse):
    source_df = create_source_records_df(
        spark,
        make_updated_record("A", 1),
        make_updated_record("A", 2),
        make_updated_record("", 3),
        make_updated_record("B", 4),
    )
    for page_size, expected in {3: (3, 1, True), 4: (4, 2, False)}.items():
        options = {
            "since": at(0),
            "load": False,
            "merge": False,
            "limit": PageLimit(page_size, 1),
        }
        summary = ingest.pull(warehouse, source_df, **options)
        assert (
            summary.rows_written,
            summary.distinct_incidents,
            summary.cut_short,
        ) == expected


def test_future_watermark_logs_warning(spark, warehouse, caplog):
    advance(warehouse.watermarks.read(), mark=at(1), stored_at=at(1))
    assert not caplog.records
    advance(warehouse.watermarks.read(), mark=at(3), stored_at=at(1))
    assert "2:00:00 in the future" in caplog.text


def test_backfill_loads_utc_month_without_updating_watermark(spark, warehouse):
    store_watermark(warehouse, 1)
    start_times = {
        "first": "2025-12-01",
        "last": "2026-01-01T00:30+01:00",
        "before": "2025-11-30T23:59:59.999999",
        "after": "2026-01-01",
    }
    source_df = create_source_records_df(
        spark,
        *(
            make_updated_record(k, 5, start_dt=start)
            for k, start in start_times.items()
        ),
    )
    assert ingest.backfill(warehouse, source_df, "2025-12").watermark_after is None
    assert collect_sorted_tuples(
        warehouse.current.read(), "incident_id", "last_run_type", "last_query_name"
    ) == [
        ("first", "monthly", "backfill"),
        ("last", "monthly", "backfill"),
    ]
    assert state(warehouse) == (2, 2, at(1))


def test_extract_filters_on_parsed_timestamp_regardless_of_format(spark):
    included = [
        "2025-11-30T00:01-23:59",
        "2026-01-01T23:58+23:59",
        "\t2025-12-05",
        "\xa02025-12-05",
    ]
    excluded = ["2025-12-01T00:00+00:01", " 2026-01-01", "2025-12-32", "December", None]
    source_df = create_source_records_df(
        spark, *(make_raw_record(start_dt=text) for text in included + excluded)
    )
    extracted_df = Extract.started_in("2025-12").take(source_df)
    assert collect_sorted_tuples(extracted_df, "start_dt") == [
        (text,) for text in sorted(included)
    ]


def test_range_backfill_merges_in_month_order_and_skips_invalid_months(
    spark, warehouse
):
    source_df = create_source_records_df(
        spark,
        make_raw_record(start_dt="2026-01-05", description="January"),
        make_raw_record(start_dt="2025-11-05", description="November"),
        make_raw_record(start_dt="2025-12-05", id="sound"),
        make_raw_record(start_dt="2025-12-06", id=None),
    )
    assert collect_sorted_tuples(
        bulk.backfill_months(warehouse, source_df, "2025-10", "2026-01")
    ) == [
        ("2025-10", "empty", 0, 0, 0),
        ("2025-11", "loaded", 1, 0, 1),
        ("2025-12", "invalid", 2, 1, 0),
        ("2026-01", "loaded", 1, 0, 1),
    ]
    assert warehouse.log.read().select("snapshot_id").distinct().count() == 2
    assert collect_sorted_tuples(warehouse.current.read(), "description") == [
        ("January",)
    ]
    assert not warehouse.watermarks.exists()


@pytest.mark.parametrize(
    ("step", "log_rows"), [(ingest.LANDED, 1), (ingest.APPENDED, 2), (ingest.MERGED, 2)]
)
def test_retry_completes_pull_after_failure_at_any_step(
    spark, warehouse, step, log_rows
):
    store_watermark(warehouse, 1)
    source_df = create_source_records_df(spark, make_updated_record("A", 2))
    failing_steps = [step]

    def fail_once(completed_step):
        if completed_step in failing_steps:
            failing_steps.clear()
            raise ConnectionError("the cluster went away")

    scheduled.with_retries(lambda: ingest.pull(warehouse, source_df, on_step=fail_once))
    assert state(warehouse) == (log_rows, 1, at(2))
    assert warehouse.log.read().select("snapshot_id").distinct().count() == log_rows


@pytest.mark.parametrize(
    ("error", "attempts"), [(OSError, 4), (errors.InvalidRecords, 1)]
)
def test_only_transient_errors_are_retried(error, attempts):
    calls = []

    def fail():
        calls.append(None)
        raise error

    with pytest.raises(error):
        scheduled.with_retries(fail)
    assert len(calls) == attempts


def test_extract_windows_are_derived_from_scheduled_time():
    assert scheduled.get_daily_window_start(to_utc("2026-02-18T00:00")) == to_utc(
        "2026-02-16T23:55"
    )
    assert scheduled.get_previous_month(to_utc("2026-01-01T00:10")) == "2025-12"
    assert scheduled.get_previous_month(to_utc("2026-03-31T23:00")) == "2026-02"
    assert scheduled.get_previous_month("2026-03-01T00:10+01:00") == "2026-01"
    assert month_range("2025-11", "2026-02") == [
        "2025-11",
        "2025-12",
        "2026-01",
        "2026-02",
    ]


def test_scheduled_jobs_build_marts_only_after_loading_rows(spark, warehouse):
    source_df = create_source_records_df(
        spark, make_updated_record("A", 2), make_updated_record("B", 3)
    )
    assert scheduled.run_daily_job(warehouse, source_df, at(96)).checks is None
    assert not warehouse.table("run_log").exists()

    assert scheduled.run_daily_job(
        warehouse, source_df, at(24), clock=lambda: at(24)
    ).checks.passed
    first_of_month = to_utc("2026-02-01T00:10")
    monthly_result = scheduled.run_monthly_job(
        warehouse, source_df, first_of_month, lambda: first_of_month
    )
    assert monthly_result.checks.passed and monthly_result.checks.report.count() == 44
    assert collect_sorted_tuples(
        warehouse.table("fact_snapshot_enriched").read(), "incident_id", "run_type"
    ) == [
        ("A", "daily"),
        ("A", "monthly"),
        ("B", "daily"),
        ("B", "monthly"),
    ]

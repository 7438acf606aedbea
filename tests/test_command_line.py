"""End-to-end CLI tests that run commands in sequence against a single warehouse."""

import json
from datetime import timedelta

import pytest

from kerbline import schemas
from kerbline.cli import main
from kerbline.clock import to_utc
from tests import awkward_data
from tests.support import at, make_raw_record, collect_sorted_tuples, write_parquet


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(name, *args):
        path_args = ["--data", str(tmp_path / "data")]
        if name != "query":
            path_args += ["--warehouse", str(tmp_path / "warehouse")]
        exit_code = main([name, *path_args, *args])
        summary = json.loads(capsys.readouterr().out)
        assert exit_code == (0 if summary["ok"] else 1)
        return summary

    return run_command


def test_end_to_end_from_source_to_validated_marts(run, tmp_path):
    records = [
        make_raw_record(id=incident_id, record_no=index)
        for index, incident_id in enumerate("AB")
    ]
    write_parquet(
        tmp_path / "data/source_records.parquet", schemas.SOURCE_RECORDS, records
    )

    assert run("pull", "--load")["error"] == "MissingWatermark"
    assert run("backfill", "--month", "2026-01", "--merge")["error"] == "RunRefused"
    assert run("merge")["error"] == "EmptyLog"

    pull_summary = run("pull", "--since", "2026-01-01")
    assert (pull_summary["rows_written"], pull_summary["rows_loaded"]) == (2, 0)
    assert run("load", pull_summary["output_path"]) == {
        "ok": True,
        "rows_loaded": 2,
        "files": {},
    }
    assert run("merge", "--pending")["current_rows"] == 2
    assert run("catch-up") == {"ok": True, "failed_checks": []}
    assert run("refresh") == {"ok": True, "failed_checks": []}
    assert run("check", "--freshness-hours", "0")["failed_checks"] == [
        "fact_incident_snapshot.freshness()",
        "run_log.recent_runs()",
    ]
    assert run("daily", "--scheduled-at", "2026-06-01")["marts"] == "skipped"


def test_landing_zone_commands_and_named_queries(spark, run, tmp_path):
    awkward_data.write_dataset(tmp_path / "data")
    summary = run("landed-runs")
    assert not summary["ok"] and sum(summary["runs"].values()) == 42

    retention_days = str((to_utc() - to_utc("2026-02-16")) / timedelta(days=1))
    dry_run_summary = run("expire", f"--days={retention_days}", "--dry-run")
    assert (
        dry_run_summary["files_expired"] > 0
        and run("expire", f"--days={retention_days}") == dry_run_summary
    )
    assert run("expire", f"--days={retention_days}")["files_expired"] == 0

    path = run("query", "road_ranking", "--out", str(tmp_path / "roads"))["output_path"]
    assert {row.road for row in spark.read.parquet(path).collect()} == {
        "mill road",
        "ash way",
    }


def test_named_queries_do_not_modify_warehouse(spark, run, tmp_path):
    def run_query(name):
        run(
            "query",
            name,
            f"--warehouse={tmp_path}/warehouse",
            f"--out={tmp_path}/{name}",
        )
        return spark.read.parquet(f"{tmp_path}/{name}")

    records = [
        make_raw_record(id=incident_id, record_no=index)
        for index, incident_id in enumerate("AB")
    ]
    write_parquet(
        tmp_path / "data/source_records.parquet", schemas.SOURCE_RECORDS, records
    )
    assert run("backfill", "--month", "2020-01", "--load")["error"] == "EmptyBackfill"
    run("pull", "--since", "2026-01-01", "--load")
    expire_summary = run("expire", "--days=-1", f"--report={tmp_path}/expired")[
        "real_files"
    ]
    assert (
        expire_summary["files_expired"]
        == spark.read.parquet(f"{tmp_path}/expired").count()
        > 0
    )
    paths_before = sorted((tmp_path / "warehouse").rglob("*"))

    assert collect_sorted_tuples(run_query("watermark_trail"), "watermark_after") == [
        (None,),
        (at(2),),
    ]
    assert collect_sorted_tuples(run_query("merge_latest_snapshot"), "incident_id") == [
        ("A",),
        ("B",),
    ]
    assert collect_sorted_tuples(run_query("stream_run_health"), "rows_loaded") == [
        (2,)
    ]
    assert sorted((tmp_path / "warehouse").rglob("*")) == paths_before

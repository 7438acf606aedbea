"""Tests for landed response pages and NDJSON files. All malformed input here is synthetic."""

import json
import os
import random
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException

from kerbline import schemas
from kerbline.jobs import bulk, files, ingest
from kerbline.models.records import validate
from kerbline.sources import ndjson
from kerbline.sources.pages import RunPages
from kerbline.sources.scratch import Scratch
from kerbline.sources.values import create_local_df
from tests.support import (
    at,
    create_df,
    make_raw_record,
    create_source_records_df,
    override_spark_conf,
    collect_sorted_tuples,
)

REQUIRED_FIELDS_JSON = '"snapshot_id":"s","snapshot_ts":"2026-01-10","run_type":"r","query_name":"q","incident_id":""'


def line(extra=""):
    return f"{{{REQUIRED_FIELDS_JSON}{extra and ','}{extra}}}"


def element(**fields):
    return {
        name.replace("sys_", ":"): value
        for name, value in make_raw_record(**fields).items()
    }


def landed(spark, bodies_by_run, **overrides_by_run):
    """Build the landed runs and pages DataFrames, numbering each run's pages from 1."""
    defaults = {"started_at": at(9), "command": "pull", "max_pages": 3, "do_load": True}
    runs = [
        defaults
        | {"run_id": run_id, "do_merge": True}
        | overrides_by_run.get(run_id, {})
        for run_id in bodies_by_run
    ]
    pages = [
        (
            run_id,
            page_number,
            body if isinstance(body, str | None) else json.dumps(body),
        )
        for run_id, bodies in bodies_by_run.items()
        for page_number, body in enumerate(bodies, 1)
    ]
    runs_df = create_df(spark, schemas.LANDED_RUNS, runs)
    return runs_df, create_local_df(spark, pages, schemas.LANDED_PAGES)


def test_run_stops_at_first_empty_or_malformed_page(spark):
    malformed_bodies = [
        None,
        "",
        "[{}",
        "[{}]]",
        "[{}] [{}]",
        '"[]"',
        "null",
        "{}",
        '{"data":"[{}]"}',
    ]
    bodies = {
        "capped": [[{}], {"data": [{}, {}]}, [{}], "never read"],
        "ended": [[{}], {"data": None}, "never read"],
        "stale": [[], [{}]],
        **{f"bad {i}": [[{}], body] for i, body in enumerate(malformed_bodies)},
    }
    runs_df, pages_df = landed(spark, bodies)
    run_pages = RunPages.read(runs_df, pages_df.union(pages_df), Scratch(spark))
    assert collect_sorted_tuples(
        run_pages.elements(), "run_id", "page_number", "element_no"
    ) == [
        ("capped", 1, 1),
        ("capped", 2, 1),
        ("capped", 2, 2),
        ("capped", 3, 1),
        ("ended", 1, 1),
    ]
    assert collect_sorted_tuples(run_pages.bad) == [
        (f"bad {i}", 2) for i in range(len(malformed_bodies))
    ]


def test_elements_preserve_json_and_only_objects_are_valid_records(spark):
    elements = [
        element(id=12, count=2.0, longitude=-31.0712, extra={"deep": [1, None]}),
        element(
            point={"type": "Point", "coordinates": ["-31.0712", 46.0447], "crs": 1}
        ),
        element(point="nowhere"),
        json.dumps(element()),
        [element()],
        None,
    ]
    run_pages = RunPages.read(*landed(spark, {"run": [elements]}), Scratch(spark))
    rows = collect_sorted_tuples(
        validate(run_pages.records()),
        "element_no",
        "record_json",
        "id",
        "faulty_fields",
    )
    assert [json.loads(row[1]) for row in rows] == elements
    assert '"count":2.0' in rows[0][1]
    assert [row[2:] for row in rows[:3]] == [("12", ""), ("A", ""), ("A", "point")]
    assert all(row[2] is None and row[3].startswith("id,") for row in rows[3:])


def test_numeric_literals_are_preserved_verbatim(spark):
    literals = ["12.50", "12.5", "1e2", "1E+999", "-0", "12345678901234567890.5"]
    escaped_text = json.dumps('1.50, "2.0" \\' * 20_000)
    elements = [
        f'{{"description":{escaped_text},"id":{literal}}}' for literal in literals
    ]
    elements += ['{"id":[1.0]}', "[1.50]", "2.50", '"3.0"', "true"]
    run_pages = RunPages.read(
        *landed(spark, {"run": [f"[{', '.join(elements)}]"]}), Scratch(spark)
    )
    _, json_texts, ids = zip(
        *collect_sorted_tuples(run_pages.records(), "element_no", "record_json", "id")
    )
    assert list(json_texts) == elements and list(ids) == [
        *literals,
        "[1.0]",
        None,
        None,
        None,
        None,
    ]


def test_single_numeric_literal_is_preserved_whether_or_not_page_needs_escaping(spark):
    rng = random.Random(0)
    literals = ["0", "-0", "0.0", "-0.0", "0.0001", "7.0", "7.00", "10000000.5", "2E1"]
    literals += [
        f"{rng.uniform(-1, 1) * 10 ** (n % 9):.{n % 10}f}" for n in range(20_000)
    ]
    bodies = {
        f"{i:05}": [f'[{{"id": {literal}}}]'] for i, literal in enumerate(literals)
    }
    run_pages = RunPages.read(*landed(spark, bodies), Scratch(spark))
    assert [
        parsed_id
        for _, parsed_id in collect_sorted_tuples(run_pages.records(), "run_id", "id")
    ] == literals


def test_bulk_ingest_applies_flags_and_validation_per_run(spark, warehouse):
    def make_page(label, **fields):
        return [element(**{"id": label, "description": label} | fields)]

    landed_dfs = landed(
        spark,
        {
            "refused": [make_page("refused")],
            "failed": [make_page("sound"), make_page("unsound", count="")],
            "empty": [],
            "landed": [make_page("landed")],
            "loaded": [make_page("loaded")],
            "merged": [make_page("first", id="shared")],
            "merged_too": [make_page("tied", id="shared")],
        },
        refused={"do_load": False},
        landed={"do_load": False, "do_merge": False},
        loaded={"do_merge": False, "command": "backfill"},
    )
    statuses = collect_sorted_tuples(
        bulk.ingest_runs(warehouse, *landed_dfs), "run_id", "status"
    )
    assert len(statuses) == 7 and all(
        run_id.startswith(status) for run_id, status in statuses
    )
    assert warehouse.landing("runs").read().count() == 4
    assert collect_sorted_tuples(
        warehouse.log.read(), "snapshot_id", "snapshot_ts", "run_type"
    ) == [
        ("loaded", at(9), "monthly"),
        ("merged", at(9), "daily"),
        ("merged_too", at(9), "daily"),
    ]
    assert collect_sorted_tuples(
        warehouse.current.read(), "incident_id", "description"
    ) == [("shared", "first")]


def test_ndjson_lines_are_validated_for_syntax_and_schema(spark):
    valid_lines = [
        line(),
        f" {line()}\t\r",
        line(
            '"count":-9223372036854775808,"latitude":46,"longitude":-3.1e1,"quadrant":null'
        ),
        line('"start_ts":" 2026-01-10 08:00+01:00 ","description":"{\\"a\\":1}"'),
        line('"count":1,"count":2'),
        line('"c\\u006funt":1'),
    ]
    invalid_lines = [
        line()[:-1],
        line() + line(),
        line() + "," + line(),
        line() + "]",
        f"[{line()}]",
        json.dumps(line()),
        "null",
        line().replace('"', "'"),
        line().replace('"r"', "null"),
        line().replace('"run_type":"r",', ""),
        *map(line, ['"ward":null', '"Count":1', '"quadrant":1', '"quadrant":["NW"]']),
        *map(
            line,
            [
                '"count":1.0',
                '"count":1e0',
                '"count":"1"',
                '"count":9223372036854775808',
            ],
        ),
        *map(
            line,
            ['"latitude":"46"', '"latitude":NaN', '"start_ts":""', '"start_ts":"2026"'],
        ),
        line('"count: BIGINT, description":"a name that looks like two"'),
    ]
    files_df = create_df(
        spark,
        schemas.LANDED_FILES,
        [{"file_path": t, "body": t} for t in valid_lines + invalid_lines],
    )
    audit_df = ndjson.audit_files(ndjson.parse_lines(ndjson.split_into_lines(files_df)))
    expected = dict.fromkeys(valid_lines, "accepted") | dict.fromkeys(
        invalid_lines, "refused"
    )
    assert dict(collect_sorted_tuples(audit_df, "file_path", "verdict")) == expected


def test_file_load_is_all_or_nothing_across_input_splits(spark, warehouse, tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    valid_line = line(f'"description":"one{chr(0x2028)}line"')
    contents = {
        "sound.jsonl": "\r\n".join([valid_line] * 300),
        "spoilt.jsonl": "\n".join([valid_line, ""] * 120 + ["{", valid_line, "{"]),
        "blank.jsonl": "\n \n",
        "empty.jsonl": "",
    }
    for name, content in contents.items():
        (input_dir / name).write_bytes(content.encode())
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        result = files.load_files(warehouse, input_dir)

    assert result.rows_loaded == warehouse.log.read().count() == 300
    assert [
        (path.rpartition("/")[2], *rest)
        for path, *rest in collect_sorted_tuples(result.refused)
    ] == [
        ("blank.jsonl", "empty", 0, 0, None),
        ("empty.jsonl", "empty", 0, 0, None),
        ("spoilt.jsonl", "refused", 123, 2, 241),
    ]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        files.load_files(warehouse, input_dir / "missing.jsonl")


def test_files_in_nested_directories_are_loaded_or_reported(warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    visible_files = ["a.jsonl", "day=1/c", "incremental/deep/b.jsonl"]
    hidden_files = [".e.jsonl", "_c.jsonl", "incremental/_old/d.jsonl"]
    for name in [*visible_files, *hidden_files, "_SUCCESS", "_temporary/0/part.json"]:
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text(line())
    result = files.load_files(warehouse, input_dir)
    assert collect_sorted_tuples(result.rows, "file_path") == [
        (f"file:{input_dir}/{name}",) for name in visible_files
    ]
    rejected_files = collect_sorted_tuples(result.refused, "file_path", "verdict")
    assert rejected_files == [
        (f"file:{input_dir}/{name}", "hidden") for name in hidden_files
    ]


def test_only_latest_pull_in_output_directory_is_loaded(spark, warehouse, tmp_path):
    options = {
        "since": at(0),
        "out": str(tmp_path / "out + more"),
        "load": False,
        "merge": False,
    }
    for incident_id in ("first", "second"):
        ingest.pull(
            warehouse,
            create_source_records_df(spark, make_raw_record(id=incident_id)),
            **options,
        )
    assert files.load_files(warehouse, options["out"]).refused.isEmpty()
    assert collect_sorted_tuples(warehouse.log.read(), "incident_id") == [("second",)]


def test_expiry_report_uses_per_file_modification_time(spark, tmp_path):
    ages_in_days = {
        "deep/er/old.json": 14.001,
        "edge.jsonl": 14,
        "new.ndjson": 1,
        "old.txt": 99,
    }
    for name, days in ages_in_days.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("abc")
        os.utime(tmp_path / name, (0, at(-24 * days).timestamp()))
    result = files.report_expired_files(
        spark, [tmp_path, tmp_path / "missing"], now=at(0)
    )
    assert (result.files_expired, result.files_kept, result.bytes_freed) == (1, 2, 3)
    assert all((tmp_path / name).exists() for name in ages_in_days)


def test_expiry_reports_same_counts_with_and_without_dry_run(spark, warehouse):
    cutoff = at(0) - timedelta(days=14)
    expired_ts = cutoff - timedelta(microseconds=1)
    rows = [
        ("raw/backfill/old.ndjson", expired_ts, "é\n"),
        ("raw/incremental/edge.jsonl", cutoff, ""),
        ("raw/incremental/old.jsonl.bak", expired_ts, ""),
    ]
    table = warehouse.table("landed_files")
    table.replace(create_local_df(spark, rows, schemas.LANDED_FILES))
    for dry_run, remaining_rows in [(True, rows), (False, rows[1:])]:
        result = files.expire_files(warehouse, now=at(0), dry_run=dry_run)
        assert (result.files_expired, result.files_kept, result.bytes_freed) == (
            1,
            1,
            3,
        )
        assert collect_sorted_tuples(table.read()) == remaining_rows
    assert table.days_changed_since(1) == {expired_ts.date()}
    assert (
        files.expire_files(warehouse, now=at(0)).files_expired == 0
        and table.version() == 2
    )

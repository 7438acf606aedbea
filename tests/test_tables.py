"""Tests for table storage and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.jobs.warehouse import Warehouse
from kerbline.sources.filesystem import Folder, TemporaryFolder
from kerbline.sources.parquet_files import ParquetFiles
from kerbline.sources.scratch import Scratch
from kerbline.sources.tables import ConcurrentWriteError, format_version_folder
from kerbline.streaming import monitors
from tests.support import (
    at,
    get_scanned_partitions,
    create_log_df,
    make_log_row,
    get_executed_plan,
    collect_sorted_tuples,
    write_parquet,
)


def ids(df):
    return "".join(row[0] for row in collect_sorted_tuples(df, "incident_id"))


def test_unwritten_table_is_empty(warehouse):
    assert not warehouse.log.exists()
    assert warehouse.log.read().schema == schemas.LOG
    assert warehouse.log.read().isEmpty()


def test_appends_accumulate_until_replace(spark, warehouse):
    log = warehouse.log
    log.append(create_log_df(spark, make_log_row("a")))
    assert ids(log.append(create_log_df(spark, make_log_row("b")))) == "b"
    previous_df = log.read()
    log.replace(previous_df.where("incident_id = 'b'"))
    log.append(create_log_df(spark, make_log_row("c")))
    assert (ids(previous_df), ids(log.read())) == ("ab", "bc")
    assert (log.version(), len(log.live_folders())) == (4, 2)


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    log = warehouse.log
    log.replace(create_log_df(spark, make_log_row("a")))
    with pytest.raises(PySparkException):
        log.replace(
            log.read().withColumn("description", F.raise_error("lost").cast("string"))
        )
    # A crashed job cannot clean up, so it leaves orphan files in its hidden staging directory.
    orphan_dir = (
        Path(urlparse(log.path).path)
        / "_unfinished-7/kind=append/snapshot_date=2026-01-10"
    )
    write_parquet(orphan_dir / "part-0.parquet", schemas.LOG, [make_log_row("x")])
    assert ids(log.read()) == "a"
    log.append(create_log_df(spark, make_log_row("b")))
    assert ids(log.read()) == "ab"
    monitors.monitor_runs(warehouse, log.stream()).awaitTermination()
    assert collect_sorted_tuples(
        monitors.run_health(warehouse).read(), "rows_loaded"
    ) == [(1,)]


def test_conflicting_write_fails_and_can_be_retried(spark, warehouse, monkeypatch):
    slow_writer = warehouse.log
    df = create_log_df(spark, make_log_row("a"))
    original_save = slow_writer._save

    def save_with_concurrent_write(*args):
        original_save(*args)
        warehouse.log.replace(create_log_df(spark, make_log_row("b")))

    monkeypatch.setattr(slow_writer, "_save", save_with_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        slow_writer.append(df)
    assert [path.name for path in Path(urlparse(slow_writer.path).path).iterdir()] == [
        "write=000001"
    ]
    warehouse.log.append(df)
    assert ids(warehouse.log.read()) == "ab"


@pytest.mark.parametrize("writes", [0, 1, 2, 3, 4096, 5000])
def test_latest_version_lookup_avoids_linear_scan(warehouse, monkeypatch, writes):
    log = warehouse.log
    lookups = []
    original_has = Folder.has
    for version in range(1, writes + 1):
        Path(urlparse(log.path).path, format_version_folder(version)).mkdir(
            parents=True
        )
    monkeypatch.setattr(
        Folder,
        "has",
        lambda self, name: lookups.append(name) or original_has(self, name),
    )
    assert log.version() == writes and len(lookups) < 30


def test_write_with_duplicate_idempotency_token_is_skipped(spark, warehouse):
    warehouse.log.append(create_log_df(spark, make_log_row("a")), token="batch_1")
    assert (
        ids(
            warehouse.log.append(
                create_log_df(spark, make_log_row("b")), token="batch_1"
            )
        )
        == "a"
    )
    warehouse.log.append(create_log_df(spark, make_log_row("c")), token="batch_11")
    assert ids(warehouse.log.read()) == "ac"


def test_replace_days_preserves_other_partitions_and_origin_file(spark, tmp_path):
    origin = tmp_path / "origin.parquet"
    write_parquet(
        origin, schemas.LOG, [make_log_row("a", seen=1), make_log_row("b", seen=25)]
    )
    original_bytes = origin.read_bytes()
    origins = {"bronze_incidents": ParquetFiles(spark, str(origin), schemas.LOG)}
    log = Warehouse(spark, tmp_path / "with space", origins).log
    log.append(
        create_log_df(
            spark,
            make_log_row("c", seen=25),
            make_log_row("d", seen=49),
            make_log_row("e", seen=73),
        )
    )
    log.replace_days(
        create_log_df(spark, make_log_row("f", seen=26)), [at(25).date(), at(49).date()]
    )
    assert ids(log.read()) == "aef"
    log.append(create_log_df(spark, make_log_row("g", seen=49)))
    assert ids(log.read()) == "aefg"
    assert ids(log.read_since(at(26))) == "efg"
    assert ids(log.read_days([at(1).date(), at(49).date()])) == "ag"
    assert "GreaterThanOrEqual(snapshot_ts" in get_executed_plan(
        log.read_days([at(49).date()])
    )
    assert ids(log.read_newest()) == "e"
    assert log.days_changed_since(1) == {at(25).date(), at(49).date()}
    assert log.appended_since(1) is None and ids(log.appended_since(2)) == "g"
    log.replace_days(create_log_df(spark), [at(1).date(), at(73).date()])
    assert ids(log.read()) == "fg"
    assert origin.read_bytes() == original_bytes


def test_files_are_partitioned_by_utc_day_and_clustered(spark, warehouse):
    rows = [
        make_log_row(incident_id, seen=hour)
        for incident_id in "cab"
        for hour in (23.99, 24)
    ]
    warehouse.log.append(create_log_df(spark, *rows))
    files = sorted(Path(warehouse.root).rglob("*.parquet"))
    assert [file.parent.name for file in files] == [
        "snapshot_date=2026-01-10",
        "snapshot_date=2026-01-11",
    ]
    for file in files:
        assert pq.ParquetFile(file).read()["incident_id"].to_pylist() == ["a", "b", "c"]
    assert get_scanned_partitions(warehouse.log.read_since(at(24))) == ["2026-01-11"]


@pytest.mark.parametrize("one_day", [False, True])
def test_rows_with_constant_timestamp_are_clustered(spark, warehouse, one_day):
    df = (
        create_log_df(spark, *map(make_log_row, "cab"))
        .coalesce(1)
        .withColumn("snapshot_ts", F.lit(at(0)))
    )
    warehouse.log.replace(df, one_day=one_day)
    (file,) = Path(warehouse.root).rglob("*.parquet")
    assert pq.ParquetFile(file).read()["incident_id"].to_pylist() == ["a", "b", "c"]


def test_stored_tables_can_be_queried_in_sql(spark, warehouse):
    warehouse.log.append(create_log_df(spark, make_log_row("a")))
    assert warehouse.create_views() == ["bronze_incidents"]
    assert ids(spark.sql("SELECT * FROM bronze_incidents")) == "a"


def test_scratch_is_created_in_checkpoint_dir_and_removed_on_exit(spark):
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        scratch_dir = Path(urlparse(scratch.path).path)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.parent == Path(urlparse(checkpoint_dir).path)
    assert scratch_dir.parent.exists() and not scratch_dir.exists()


def test_scratch_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={"spark.master": "yarn"},
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Scratch(cluster_session)


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, tmp_path)

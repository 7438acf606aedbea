"""Tests that each streaming job matches its batch SQL regardless of batching, restarts and crashes."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbline import schemas
from kerbline.jobs.refresh import build_marts
from kerbline.jobs.warehouse import Warehouse
from kerbline.plans.sql import get_statement
from kerbline.plans.streams import stream_new_versions
from kerbline.sources.dataset import LANDED_FILES, LOG, SCHEMAS, Dataset
from kerbline.sources.parquet_files import ParquetFiles
from kerbline.sources.tables import Table
from kerbline.streaming import ingest, marts, monitors
from tests import awkward_data
from tests.support import (
    assert_same_table,
    at,
    get_scanned_partitions,
    create_log_df,
    make_log_row,
    make_raw_record,
    run_sql,
    collect_sorted_tuples,
    write_parquet,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("awkward")
    awkward_data.write_dataset(path, seed=5)
    return path


@pytest.fixture
def crash(monkeypatch):
    """Run a stream and inject a failure right after its first write, before Spark commits the batch."""

    def run(start_query):
        original_save = Table._save

        def save_then_fail(*args):
            original_save(*args)
            raise ConnectionError("the cluster went away")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "_save", save_then_fail)
            start_query().awaitTermination()

    return run


@pytest.fixture
def deliver(spark, folder, tmp_path, warehouse, crash):
    """Stream a table in three randomized micro-batches, restarting after the first and crashing in the second."""

    def run(job, table_name=LOG):
        table = pq.read_table(folder / f"{table_name}.parquet")
        row_indices = random.Random(0).sample(range(len(table)), len(table))
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()

        def start_query():
            source = ParquetFiles(spark, str(input_dir), SCHEMAS[table_name])
            return job(warehouse, source.stream(files_per_batch=1))

        pq.write_table(table.take(row_indices[::3]), input_dir / "0.parquet")
        start_query().awaitTermination()
        for batch_id in (1, 2):
            pq.write_table(
                table.take(row_indices[batch_id::3]), input_dir / f"{batch_id}.parquet"
            )
        crash(start_query)
        start_query().awaitTermination()

    return run


@pytest.mark.parametrize(
    ("job", "result", "sql"),
    [
        (
            marts.maintain_current,
            lambda warehouse: warehouse.current.read().drop("loaded_at"),
            "stream_current_state",
        ),
        (
            marts.maintain_history,
            lambda warehouse: warehouse.table("dim_incident_history").read(),
            "dim_incident_history",
        ),
        (
            monitors.monitor_runs,
            lambda warehouse: monitors.run_health(warehouse).read(),
            "stream_run_health",
        ),
        (
            monitors.count_hourly,
            lambda warehouse: monitors.hourly_counts(warehouse).read(),
            "stream_hourly_incidents",
        ),
        (
            monitors.track_bursts,
            monitors.read_location_bursts,
            "stream_location_bursts",
        ),
    ],
)
def test_log_stream_output_matches_batch_sql(
    folder, warehouse, deliver, job, result, sql
):
    deliver(job)
    assert_same_table(result(warehouse).toArrow(), run_sql(folder, get_statement(sql)))


def test_each_file_loads_exactly_once(folder, warehouse, deliver):
    deliver(ingest.load_landed_files, LANDED_FILES)
    expected_loaded = run_sql(folder, get_statement("load_landed_files")).drop_columns(
        "file_path"
    )
    assert_same_table(warehouse.log.read().toArrow(), expected_loaded)
    audit_sql = get_statement("audit_landed_files")
    expected_rejected = run_sql(
        folder, f"FROM ({audit_sql}) WHERE verdict <> 'accepted'"
    )
    assert_same_table(
        warehouse.table("refused_files").read().toArrow(), expected_rejected
    )


def assert_each_version_once(feed_df, log_df):
    emitted_rows = collect_sorted_tuples(feed_df)
    source_rows = set(
        collect_sorted_tuples(
            log_df.where("source_updated_at IS NOT NULL"), *feed_df.columns
        )
    )
    assert set(emitted_rows) <= source_rows
    assert sorted(row[:2] for row in emitted_rows) == sorted(
        {row[:2] for row in source_rows}
    )


def test_each_version_is_emitted_exactly_once(spark, folder, warehouse, deliver):
    deliver(marts.announce_versions)
    assert_each_version_once(
        marts.version_feed(warehouse).read(), Dataset(spark, folder).log
    )


def test_each_version_in_sample_data_is_emitted_exactly_once(spark, data_dir):
    assert_each_version_once(
        stream_new_versions(spark, data_dir), Dataset(spark, data_dir).log
    )


def test_log_stream_reads_appends_and_ignores_rewrites(spark, tmp_path):
    write_parquet(tmp_path / "old.parquet", schemas.LOG, [make_log_row()])
    origin = ParquetFiles(spark, str(tmp_path / "old.parquet"), schemas.LOG)
    warehouse = Warehouse(spark, tmp_path / "warehouse", {LOG: origin})

    def run_and_get_row_counts():
        monitors.monitor_runs(warehouse, warehouse.log.stream()).awaitTermination()
        return collect_sorted_tuples(
            monitors.run_health(warehouse).read(), "rows_loaded"
        )

    assert run_and_get_row_counts() == [(1,)]
    warehouse.log.append(create_log_df(spark, make_log_row("B"), make_log_row("C")))
    warehouse.log.replace(warehouse.log.read())
    assert run_and_get_row_counts() == [(3,)]


def test_small_batch_reads_and_writes_only_affected_state_partitions(
    spark, warehouse, monkeypatch
):
    def append_and_process(*days):
        rows = [
            make_log_row(f"{days} {n}", 24 * n, 24 * n, start_ts=at(24 * n))
            for n in days
        ]
        warehouse.log.append(create_log_df(spark, *rows))
        for job in (monitors.count_hourly, marts.announce_versions):
            job(warehouse, warehouse.log.stream()).awaitTermination()

    append_and_process(*range(20))
    scanned_partitions = set()
    original_load = Table._load

    def spy_load(*args):
        df = original_load(*args)
        scanned_partitions.update(get_scanned_partitions(df))
        return df

    monkeypatch.setattr(Table, "_load", spy_load)
    append_and_process(1, 18)
    assert scanned_partitions == {"2026-01-11", "2026-01-28"}
    for table in (monitors.hourly_counts(warehouse), marts.version_feed(warehouse)):
        assert set(map(str, table.days_changed_since(1))) == scanned_partitions


def test_late_event_merges_two_bursts_in_running_stream(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    log_stream = ParquetFiles(spark, str(input_dir), schemas.LOG).stream()
    query = monitors.track_bursts(warehouse, log_stream, every="100 milliseconds")

    def process_and_get_bursts(*hours):
        rows = [make_log_row(str(hour), start_ts=at(hour)) for hour in hours]
        write_parquet(input_dir / "_arriving", schemas.LOG, rows)
        (input_dir / "_arriving").rename(input_dir / f"{hours[0]}.parquet")
        query.processAllAvailable()
        return collect_sorted_tuples(
            monitors.read_location_bursts(warehouse), "first_start", "incidents"
        )

    try:
        assert process_and_get_bursts(0, 1, 10, 11, 15, 16) == [
            (at(0), 2),
            (at(10), 2),
            (at(15), 2),
        ]
        assert process_and_get_bursts(13) == [(at(0), 2), (at(10), 5)]
    finally:
        query.stop()


def test_ingest_writes_one_snapshot_per_micro_batch(spark, warehouse, tmp_path, crash):
    input_dir = tmp_path / "inbox"

    def start_query(hour=24):
        records_stream = ParquetFiles(
            spark, str(input_dir), schemas.SOURCE_RECORDS
        ).stream()
        return ingest.ingest_records(warehouse, records_stream, clock=lambda: at(hour))

    first_batch = [
        make_raw_record(description="new"),
        make_raw_record(id="B", count="two"),
    ]
    write_parquet(input_dir / "0.parquet", schemas.SOURCE_RECORDS, first_batch)
    crash(start_query)
    start_query().awaitTermination()
    late_record = make_raw_record(description="old", sys_updated_at=at(1).isoformat())
    write_parquet(input_dir / "1.parquet", schemas.SOURCE_RECORDS, [late_record])
    start_query(25).awaitTermination()
    # Delete the commit marker to simulate a crash after all writes but before the checkpoint commit.
    for commit_file in Path(warehouse.root).glob(
        "checkpoints/ingest_records/commits/*1*"
    ):
        commit_file.unlink()
    start_query(26).awaitTermination()

    log_rows = collect_sorted_tuples(warehouse.log.read(), "snapshot_ts", "description")
    assert log_rows == [(at(24), "new"), (at(25), "old")]
    assert collect_sorted_tuples(warehouse.current.read(), "description") == [("new",)]
    quarantined_df = warehouse.table("quarantined_records").read()
    assert collect_sorted_tuples(quarantined_df, "id", "count", "faulty_fields") == [
        ("B", "two", "count")
    ]
    history_df = warehouse.table("dim_incident_history").read()
    assert collect_sorted_tuples(history_df, "valid_from", "description") == [
        (at(1), "old"),
        (at(2), "new"),
    ]

"""Streaming ingestion of raw records and landed NDJSON files into the log."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbline.clock import to_utc
from kerbline.jobs.catch_up import update_marts
from kerbline.jobs.files import load_lines
from kerbline.jobs.ingest import quarantine_invalid
from kerbline.jobs.merge import merge_candidates
from kerbline.jobs.warehouse import Warehouse
from kerbline.models.current import get_latest_rows
from kerbline.models.snapshots import PULL, Snapshot
from kerbline.sources import ndjson
from kerbline.sources.scratch import Scratch
from kerbline.streaming.batches import start_foreach_batch


def ingest_records(
    warehouse: Warehouse,
    records: DataFrame,
    every: str | None = None,
    clock: Callable[[], datetime] = to_utc,
) -> StreamingQuery:
    """Ingest each batch of raw records as a snapshot: append it, merge it and refresh the marts.

    A stream cannot wait for a manual fix, so invalid records are quarantined instead of failing
    the batch. A replayed batch keeps the snapshot id under which it was first appended.
    Data quality checks need full table scans, so they are left to the `check` command.
    """

    def process_batch(batch_df: DataFrame, token: str) -> None:
        snapshot = Snapshot.draw(PULL, clock())
        with Scratch(warehouse.spark) as scratch:
            valid_df = quarantine_invalid(warehouse, batch_df, scratch, token)
            appended_df = warehouse.log.append(snapshot.stamp(valid_df), token)
        if not appended_df.isEmpty():
            merge_candidates(
                warehouse,
                get_latest_rows(appended_df),
                snapshot.snapshot_ts,
                token=token,
            )
            update_marts(warehouse, clock())

    return start_foreach_batch(
        records, warehouse, "ingest_records", process_batch, every
    )


def load_landed_files(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load a stream of files given as (`file_path`, `body`) rows. Each file is all-or-nothing."""

    def process_batch(batch_df: DataFrame, token: str) -> None:
        with Scratch(warehouse.spark) as scratch:
            load_lines(warehouse, ndjson.split_into_lines(batch_df), scratch, token)

    return start_foreach_batch(
        files, warehouse, "load_landed_files", process_batch, every
    )

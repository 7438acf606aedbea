"""Landing zone jobs: load NDJSON files into the log and expire old files."""

import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.clock import to_utc
from kerbline.functions.times import utc_day
from kerbline.jobs.warehouse import Warehouse
from kerbline.sources import dataset, ndjson
from kerbline.sources.filesystem import Folder
from kerbline.sources.inbox import Inbox
from kerbline.sources.scratch import Scratch, materialize
from kerbline.sources.values import create_local_df, compute_aggregates

logger = logging.getLogger(__name__)

RETENTION_DAYS = 14
# Glob patterns for files written by ingestion runs and for typical external NDJSON files.
DATA_FILE_PATTERNS = ("*.json", "*.jsonl", "*.ndjson")


@dataclass(frozen=True)
class LoadResult:
    """The loaded rows with their source file paths, the row count, and the rejected files."""

    rows: DataFrame
    rows_loaded: int
    refused: DataFrame


def load_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    scratch: Scratch | None = None,
    idempotency_token: str = "",
    hidden_files: Sequence[str] = (),
) -> LoadResult:
    """Append the lines of every valid file to the log, and record the rejected files.

    `lines` comes from `ndjson.read_inbox_lines` or `ndjson.split_into_lines`. The result's rows
    are readable for the lifetime of `scratch`. Repeating a load with the same non-empty
    `idempotency_token` adds no rows.
    """
    parsed = (scratch or Scratch(warehouse.spark)).keep(ndjson.parse_lines(lines))
    invalid_files = ndjson.audit_files(parsed).where(F.col("verdict") != "accepted")
    if hidden_files:
        hidden_audit_rows = [
            (path, "hidden", None, None, None) for path in hidden_files
        ]
        invalid_files = invalid_files.union(
            create_local_df(warehouse.spark, hidden_audit_rows, schemas.FILE_AUDIT)
        )
    rejected_files = warehouse.report("refused_files", invalid_files, idempotency_token)
    accepted_rows = ndjson.get_accepted_rows(parsed, rejected_files)
    result = LoadResult(
        accepted_rows,
        warehouse.log.append(accepted_rows, idempotency_token).count(),
        rejected_files,
    )
    logger.info("Loaded %d rows into the log.", result.rows_loaded)
    return result


def load_files(warehouse: Warehouse, *paths: str) -> LoadResult:
    """Load NDJSON files, reading folders recursively. A missing path raises an error.

    If several runs landed in one folder, only the latest is loaded. A file that Spark cannot
    read, because its name or its folder's starts with `_` or a dot, is rejected as `hidden`.
    """
    inbox = Inbox.examine(warehouse.spark, paths)
    lines = ndjson.read_inbox_lines(warehouse.spark, inbox)
    return load_lines(warehouse, lines, hidden_files=inbox.hidden)


@dataclass(frozen=True)
class RetentionPolicy:
    """Defines which landed files can expire and how long they are retained."""

    keep_for: timedelta = timedelta(days=RETENTION_DAYS)
    folders: tuple[str, ...] = ("raw/incremental/", "raw/backfill/")
    endings: tuple[str, ...] = (".jsonl", ".ndjson")

    def action(self, now: datetime) -> Column:
        """Classify each file as ignored, expired or kept, as of `now`."""
        path = F.col("file_path")
        in_folder = reduce(operator.or_, map(path.startswith, self.folders))
        has_suffix = reduce(operator.or_, map(path.endswith, self.endings))
        return (
            F.when(~(in_folder & has_suffix), "ignored")
            .when(F.col("modified_at") < now - self.keep_for, "expired")
            .otherwise("kept")
        )


@dataclass(frozen=True)
class ExpiryResult:
    """The retention action and size of each file, with totals.

    The library never deletes stored files, so `bytes_freed` is reclaimed only once the storage
    system's own retention policy removes the files reported here.
    """

    actions: DataFrame
    files_expired: int
    files_kept: int
    bytes_freed: int

    @classmethod
    def of(cls, actions: DataFrame) -> "ExpiryResult":
        """Materialize the (file_path, action, size_bytes) rows and compute their totals."""
        actions = materialize(actions)
        is_expired = F.col("action") == "expired"
        totals = compute_aggregates(
            actions,
            files_expired=F.count_if(is_expired),
            files_kept=F.count_if(F.col("action") == "kept"),
            bytes_freed=F.coalesce(
                F.sum(F.when(is_expired, F.col("size_bytes"))), F.lit(0)
            ),
        )
        logger.info("Expiry: %s", totals.asDict())
        return cls(actions, **totals.asDict())


def expire_files(
    warehouse: Warehouse,
    retention: RetentionPolicy = RetentionPolicy(),
    now: datetime | None = None,
    dry_run: bool = False,
) -> ExpiryResult:
    """Remove expired files from the landed files table, unless `dry_run` is set.

    Only days that contain an expired file are rewritten, preserving their remaining rows.
    """
    table = warehouse.table(dataset.LANDED_FILES)
    files = table.read()
    action = retention.action(to_utc(now))
    size = F.octet_length("body").cast("long").alias("size_bytes")
    result = ExpiryResult.of(files.select("file_path", action.alias("action"), size))
    if result.files_expired and not dry_run:
        is_expired = action == "expired"
        days = compute_aggregates(
            files.where(is_expired), days=F.collect_set(utc_day("modified_at"))
        ).days
        table.replace_days(table.read_days(days).where(~is_expired), days)
    return result


def report_expired_files(
    spark: SparkSession,
    folders: Sequence[str],
    patterns: Sequence[str] = DATA_FILE_PATTERNS,
    retention_days: float = RETENTION_DAYS,
    now: datetime | None = None,
) -> ExpiryResult:
    """Report files in storage last modified over `retention_days` ago, without changing them.

    Recursively scans `folders` for non-empty files whose names match one of `patterns`.
    Missing folders are skipped. Only file metadata is read, never the contents.
    """
    files = create_local_df(spark, [], schemas.FILE_LISTING)
    if existing_folders := [
        str(folder) for folder in folders if Folder(spark, folder).exists()
    ]:
        options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": f"{{{','.join(patterns)}}}",
        }
        files = spark.read.load(existing_folders, "binaryFile", **options).select(
            "_metadata.*"
        )
    is_expired = F.col("file_modification_time") < to_utc(now) - timedelta(
        days=retention_days
    )
    actions = files.select(
        "file_path", F.when(is_expired, "expired").otherwise("kept"), "file_size"
    )
    return ExpiryResult.of(actions.toDF("file_path", "action", "size_bytes"))

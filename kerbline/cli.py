"""Command-line interface: `python -m kerbline COMMAND`, or `spark-submit` with `__main__.py`.

Each command prints one JSON summary and exits with status 1 if a run, file or check failed.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame

from kerbline.clock import month_bounds, to_utc
from kerbline.errors import KerblineError
from kerbline.jobs import bulk, catch_up, files, ingest, merge, refresh, scheduled
from kerbline.jobs.warehouse import MARTS, Warehouse
from kerbline.models.extracts import PageLimit
from kerbline.plans import named_queries
from kerbline.session import build_session
from kerbline.sources.dataset import LANDED_FILES, LOG, RECORDS, Dataset
from kerbline.sources.parquet_files import FILES_PER_BATCH
from kerbline.streaming import marts, monitors
from kerbline.streaming.ingest import ingest_records, load_landed_files

Summary = dict[str, Any]

# Maps each stream name to its job and source table.
_STREAMS = {
    "records": (ingest_records, RECORDS),
    "files": (load_landed_files, LANDED_FILES),
    "current": (marts.maintain_current, LOG),
    "history": (marts.maintain_history, LOG),
    "enriched": (marts.enrich_arrivals, LOG),
    "versions": (marts.announce_versions, LOG),
    "run-health": (monitors.monitor_runs, LOG),
    "hourly": (monitors.count_hourly, LOG),
    "bursts": (monitors.track_bursts, LOG),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerbline").setLevel(logging.INFO)
    data = Dataset(build_session(), options.data)
    try:
        summary = {"ok": True} | options.run(
            Warehouse.over(data, options.warehouse), data, options
        )
    except KerblineError as error:
        summary = {"ok": False, "error": type(error).__name__, "message": str(error)}
    print(json.dumps(summary, default=str))
    return 0 if summary["ok"] else 1


def _pull(warehouse: Warehouse, data: Dataset, options: argparse.Namespace) -> Summary:
    """Ingest records changed since a given timestamp or the stored watermark."""
    return asdict(
        ingest.pull(
            warehouse, data.records, since=options.since, **_build_run_options(options)
        )
    )


def _backfill(
    warehouse: Warehouse, data: Dataset, options: argparse.Namespace
) -> Summary:
    """Ingest the incidents that started in a given month."""
    return asdict(
        ingest.backfill(
            warehouse, data.records, options.month, **_build_run_options(options)
        )
    )


def _backfill_range(
    warehouse: Warehouse, data: Dataset, options: argparse.Namespace
) -> Summary:
    """Backfill a range of months; each month is all-or-nothing."""
    months = bulk.backfill_months(
        warehouse, data.records, options.first, options.last
    ).collect()
    all_loaded = all(month.status == "loaded" for month in months)
    return {"ok": all_loaded, "months": [month.asDict() for month in months]}


def _ingest_landed_runs(
    warehouse: Warehouse, data: Dataset, _: argparse.Namespace
) -> Summary:
    """Ingest runs from their landed response pages."""
    outcomes = bulk.ingest_runs(
        warehouse, data.table("landed_runs"), data.table("landed_pages")
    )
    status_counts = _count_by(outcomes, "status")
    return {"ok": not {"refused", "failed"} & set(status_counts), "runs": status_counts}


def _load(warehouse: Warehouse, _: Dataset, options: argparse.Namespace) -> Summary:
    """Load NDJSON files into the log, rejecting files that are empty or have an invalid line."""
    result = files.load_files(warehouse, *options.paths)
    rejected_counts = _count_by(result.refused, "verdict")
    return {
        "ok": not rejected_counts,
        "rows_loaded": result.rows_loaded,
        "files": rejected_counts,
    }


def _merge(warehouse: Warehouse, _: Dataset, options: argparse.Namespace) -> Summary:
    """Merge log snapshots into the current table; defaults to the latest snapshot."""
    if options.pending:
        current = merge.merge_pending(warehouse)
    elif options.rebuild:
        current = merge.rebuild(warehouse)
    else:
        current = merge.merge_single_snapshot(warehouse, options.snapshot_id)
    return {"current_rows": current.count()}


def _refresh(warehouse: Warehouse, _: Dataset, options: argparse.Namespace) -> Summary:
    """Build all or selected marts and run data quality checks."""
    return _summarize_checks(
        refresh.refresh(warehouse, options.mart, full_refresh=options.full_refresh)
    )


def _refresh_incremental(warehouse: Warehouse, *_: object) -> Summary:
    """Refresh the marts incrementally and run data quality checks."""
    return _summarize_checks(catch_up.catch_up(warehouse))


def _check(warehouse: Warehouse, _: Dataset, options: argparse.Namespace) -> Summary:
    """Run data quality checks on the stored tables."""
    max_age = timedelta(hours=options.freshness_hours)
    return _summarize_checks(
        refresh.run_checks(warehouse, warehouse.star_schema(), max_age=max_age)
    )


def _daily(warehouse: Warehouse, data: Dataset, options: argparse.Namespace) -> Summary:
    """Pull the previous day's changes, then update and check the marts."""
    return _summarize_job(
        scheduled.run_daily_job(warehouse, data.records, options.scheduled_at)
    )


def _monthly(
    warehouse: Warehouse, data: Dataset, options: argparse.Namespace
) -> Summary:
    """Backfill the previous month, then update and check the marts."""
    return _summarize_job(
        scheduled.run_monthly_job(warehouse, data.records, options.scheduled_at)
    )


def _expire(warehouse: Warehouse, _: Dataset, options: argparse.Namespace) -> Summary:
    """Remove expired files from the landed files table, and report expired files in storage."""
    retention = files.RetentionPolicy(keep_for=timedelta(days=options.days))
    table_result = files.expire_files(warehouse, retention, dry_run=options.dry_run)
    folders = options.folder or warehouse.landing_folders
    patterns = options.pattern or files.DATA_FILE_PATTERNS
    storage_result = files.report_expired_files(
        warehouse.spark, folders, patterns, options.days
    )
    if options.report:
        storage_result.actions.where("action = 'expired'").write.parquet(options.report)
    return _summarize_expiry(table_result) | {
        "real_files": _summarize_expiry(storage_result)
    }


def _stream(
    warehouse: Warehouse, data: Dataset, options: argparse.Namespace
) -> Summary:
    """Run a streaming job, resuming from its last checkpoint."""
    job, source = _STREAMS[options.name]
    if source == LOG:
        stream_df = warehouse.log.stream(options.files_per_batch)
    else:
        stream_df = data.stream(source, options.files_per_batch)
    query = job(warehouse, stream_df, options.every)
    query.awaitTermination()
    return {"query_id": query.id}


def _query(warehouse: Warehouse, data: Dataset, options: argparse.Namespace) -> Summary:
    """Run a named read-only query and write its result to a new Parquet folder."""
    result = named_queries()[options.name](data.spark, warehouse.as_dataset(data))
    result.write.parquet(options.out)
    return {"output_path": options.out}


def _build_run_options(options: argparse.Namespace) -> dict[str, Any]:
    limit = (
        None
        if options.max_pages is None
        else PageLimit(options.page_size, options.max_pages)
    )
    run_options = {"out": options.out, "load": options.load, "merge": options.merge}
    return run_options | {"limit": limit, "note_attempt": True}


def _count_by(df: DataFrame, column: str) -> dict[str, int]:
    return dict(df.groupBy(column).count().collect())


def _summarize_expiry(expiry: files.ExpiryResult) -> Summary:
    return {name: value for name, value in vars(expiry).items() if name != "actions"}


def _summarize_checks(checks: refresh.CheckResult) -> Summary:
    return {"ok": checks.passed, "failed_checks": checks.failures}


def _summarize_job(job: scheduled.JobSummary) -> Summary:
    return asdict(job.ingestion) | (
        _summarize_checks(job.checks) if job.checks else {"marts": "skipped"}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def month(text: str) -> str:
        return f"{month_bounds(text)[0]:%Y-%m}"

    def add_command(
        name: str, handler: Callable, writes: bool = True
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        sub.add_argument(
            "--data", required=True, help="folder of input tables; never changed"
        )
        sub.add_argument(
            "--warehouse", required=writes, help="folder of the stored tables"
        )
        return sub

    pull = add_command("pull", _pull)
    backfill = add_command("backfill", _backfill)
    pull.add_argument(
        "--since", type=to_utc, help="ISO 8601 time; replaces the stored watermark"
    )
    backfill.add_argument("--month", type=month, required=True, help="yyyy-MM")
    for sub in (pull, backfill):
        sub.add_argument("--out", help="folder for the NDJSON files")
        sub.add_argument(
            "--load", action="store_true", help="append the rows to the log"
        )
        sub.add_argument(
            "--merge", action="store_true", help="also update the current table"
        )
        sub.add_argument(
            "--max-pages", type=int, help="take no more pages; by default, all"
        )
        sub.add_argument("--page-size", type=int, default=PageLimit.page_size)

    sub = add_command("backfill-range", _backfill_range)
    sub.add_argument("first", type=month, help="yyyy-MM")
    sub.add_argument("last", type=month, help="yyyy-MM")
    add_command("landed-runs", _ingest_landed_runs)
    add_command("load", _load).add_argument("paths", nargs="+", help="files or folders")

    merge_mode = add_command("merge", _merge).add_mutually_exclusive_group()
    merge_mode.add_argument("--snapshot-id", help="merge this snapshot")
    merge_mode.add_argument(
        "--pending", action="store_true", help="merge all since the last merge"
    )
    merge_mode.add_argument(
        "--rebuild", action="store_true", help="start over from the whole log"
    )

    sub = add_command("refresh", _refresh)
    sub.add_argument(
        "--mart", action="append", choices=list(MARTS), help="may be repeated"
    )
    sub.add_argument(
        "--full-refresh", action="store_true", help="rebuild the enriched fact too"
    )
    add_command("catch-up", _refresh_incremental)
    add_command("check", _check).add_argument(
        "--freshness-hours", type=float, default=36
    )

    for name, handler in (("daily", _daily), ("monthly", _monthly)):
        add_command(name, handler).add_argument(
            "--scheduled-at", type=to_utc, required=True
        )

    sub = add_command("expire", _expire)
    sub.add_argument("--days", type=float, default=files.RETENTION_DAYS)
    sub.add_argument(
        "--dry-run", action="store_true", help="report, but change nothing"
    )
    sub.add_argument(
        "--folder", action="append", help="of real files; by default the runs' own"
    )
    sub.add_argument(
        "--pattern", action="append", help="of their names, such as *.jsonl"
    )
    sub.add_argument(
        "--report", help="new Parquet folder for the list of expired real files"
    )

    sub = add_command("stream", _stream)
    sub.add_argument("name", choices=list(_STREAMS))
    sub.add_argument(
        "--every", help='such as "1 minute"; by default it catches up and stops'
    )
    sub.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    sub = add_command("query", _query, writes=False)
    sub.add_argument(
        "name", choices=list(named_queries()), metavar="NAME", help="%(choices)s"
    )
    sub.add_argument("--out", required=True)
    return parser

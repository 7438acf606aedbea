"""Ingestion runs: extract, validate, land, append to the log, merge and advance the watermark.

The steps are ordered so that a run can safely fail at any point. No records are written until
all pass validation, and the watermark advances last, so a retry extracts the same records. The
log may then contain duplicates, which the merge and the history build deduplicate.
"""

import logging
from collections.abc import Callable
from dataclasses import astuple, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.errors import EmptyBackfill, InvalidRecords, MissingWatermark, RunRefused
from kerbline.jobs.merge import merge_candidates
from kerbline.jobs.warehouse import Warehouse
from kerbline.models import records as rules
from kerbline.models import watermarks
from kerbline.models.current import get_latest_rows
from kerbline.models.extracts import Extract, PageLimit
from kerbline.models.snapshots import Snapshot
from kerbline.sources.dataset import RUNS
from kerbline.sources.scratch import Scratch
from kerbline.sources.values import create_local_df, compute_aggregates

logger = logging.getLogger(__name__)

LANDED = "landed"
APPENDED = "appended"
MERGED = "merged"


@dataclass(frozen=True)
class RunSummary:
    """Metrics for an ingestion run. `watermark_before` is a pull's effective lower bound.

    `distinct_incidents` excludes empty IDs. `cut_short` is True if a page limit truncated the
    extract.
    """

    snapshot_id: str
    rows_written: int = 0
    distinct_incidents: int = 0
    cut_short: bool = False
    rows_loaded: int = 0
    merged: bool = False
    output_path: str | None = None
    watermark_before: datetime | None = None
    watermark_after: datetime | None = None


def pull(
    warehouse: Warehouse,
    records: DataFrame,
    *,
    since: datetime | str | None = None,
    out: str | None = None,
    load: bool = True,
    merge: bool = True,
    limit: PageLimit | None = None,
    source: str = watermarks.ROAD_FEED,
    allow_rewind: bool = True,
    note_attempt: bool = False,
    started_at: datetime | None = None,
    on_step: Callable[[str], None] = logger.debug,
) -> RunSummary:
    """Ingest the records updated at or after `since`, or resume from the stored watermark.

    The records land as NDJSON in `out`. `load` appends them to the log and stores the new
    watermark; `merge` also updates the current table. `on_step` is called after each step.
    An empty pull leaves the tables unchanged. `note_attempt` records the run in `snapshot_runs`
    regardless of its outcome, for the reports on missed and late runs.
    """
    _validate_run_flags(load, merge)
    if since is not None:
        extract = Extract.updated_since(since)
    elif stored_watermark := watermarks.get_watermark(
        warehouse.watermarks.read(), source
    ):
        extract = Extract.resumed_from(stored_watermark)
    else:
        raise MissingWatermark(
            f"Source {source} has no watermark, so the pull needs `since`."
        )

    snapshot = Snapshot.draw(extract.kind, started_at)
    if note_attempt:
        _record_attempt(warehouse, snapshot, since=extract.start)
    summary = _run_ingestion(
        warehouse, records, extract, limit, snapshot, out, load, merge, on_step
    )
    if summary.rows_loaded and summary.watermark_after:
        table = warehouse.watermarks
        watermark = summary.watermark_after
        stored_at = snapshot.snapshot_ts
        table.replace(
            watermarks.advance(table.read(), watermark, stored_at, source, allow_rewind)
        )
    summary = replace(summary, watermark_before=extract.start)
    logger.info("Pull finished: %s", summary)
    return summary


def backfill(
    warehouse: Warehouse,
    records: DataFrame,
    month: str,
    *,
    out: str | None = None,
    load: bool = True,
    merge: bool = True,
    limit: PageLimit | None = None,
    note_attempt: bool = False,
    started_at: datetime | None = None,
    on_step: Callable[[str], None] = logger.debug,
) -> RunSummary:
    """Ingest the incidents that started in `month` (yyyy-MM), regardless of update time.

    The options work as in `pull`, but the watermark is not updated. Raises `EmptyBackfill` if
    the month has no incidents, since that indicates a wrong month or a broken source.
    """
    _validate_run_flags(load, merge)
    extract = Extract.started_in(month)
    snapshot = Snapshot.draw(extract.kind, started_at)
    if note_attempt:
        _record_attempt(warehouse, snapshot, month=month)
    summary = _run_ingestion(
        warehouse, records, extract, limit, snapshot, out, load, merge, on_step
    )
    if not summary.rows_written:
        raise EmptyBackfill(f"No incident began in {month}.")
    summary = replace(summary, watermark_after=None)
    logger.info("Backfill of %s finished: %s", month, summary)
    return summary


def quarantine_invalid(
    warehouse: Warehouse, records: DataFrame, scratch: Scratch, token: str = ""
) -> DataFrame:
    """Quarantine invalid records with their raw values and failed fields; return the valid ones.

    The result has columns `record_no` and `typed`, and is readable for the lifetime of `scratch`.
    """
    is_valid = rules.is_valid()
    # Validation is expensive, so materialize it once. Keep only the typed values of valid records
    # and the raw values of invalid ones.
    validated = scratch.keep(
        rules.validate(records).select(
            "record_no",
            rules.FAULTY_FIELDS,
            F.when(is_valid, F.col(rules.TYPED)).alias(rules.TYPED),
            F.when(~is_valid, F.struct(*records.columns)).alias("raw"),
        )
    )
    invalid_records = validated.where(~is_valid).select("raw.*", rules.FAULTY_FIELDS)
    warehouse.table("quarantined_records").append(invalid_records, token)
    return validated.where(is_valid).select("record_no", rules.TYPED)


def _validate_run_flags(load: bool, merge: bool) -> None:
    if merge and not load:
        raise RunRefused("A run cannot merge rows that it does not load.")


def _record_attempt(
    warehouse: Warehouse,
    snapshot: Snapshot,
    since: datetime | None = None,
    month: str | None = None,
) -> None:
    table = warehouse.table(RUNS)
    row = (*astuple(snapshot), since, month)
    table.append(create_local_df(warehouse.spark, [row], table.layout.schema))


def _run_ingestion(
    warehouse: Warehouse,
    records: DataFrame,
    extract: Extract,
    limit: PageLimit | None,
    snapshot: Snapshot,
    out: str | None,
    load: bool,
    merge: bool,
    on_step: Callable[[str], None],
) -> RunSummary:
    landing = warehouse.landing(f"{snapshot.query_name}/{snapshot.snapshot_id}", out)
    extracted = extract.take(records, limit)
    # Cache so that validation and the landing write share one scan of the source.
    validated = (
        rules.validate(extracted).select(rules.TYPED, rules.FAULTY_FIELDS).persist()
    )
    try:
        stats = compute_aggregates(
            validated,
            rows=F.count("*"),
            incidents=F.count_distinct(
                F.nullif(f"{rules.TYPED}.incident_id", F.lit(""))
            ),
            invalid=F.count_if(~rules.is_valid()),
            example=F.max(rules.FAULTY_FIELDS),
            newest=F.max(f"{rules.TYPED}.source_updated_at"),
        )
        if stats.invalid:
            raise InvalidRecords(
                f"{stats.invalid} of {stats.rows} records are invalid, one in {stats.example}."
            )
        if not (stats.rows or out):
            return RunSummary(snapshot.snapshot_id)
        landed = landing.replace(snapshot.stamp(validated))
    finally:
        validated.unpersist()
    on_step(LANDED)
    summary = RunSummary(
        snapshot.snapshot_id,
        rows_written=stats.rows,
        distinct_incidents=stats.incidents,
        cut_short=limit is not None and extract.has_more(records, stats.rows),
        output_path=landing.live_folders()[0],
        watermark_after=stats.newest,
    )
    if summary.cut_short:
        logger.warning("The page limit cut the run short after %d records.", stats.rows)
    if not (load and stats.rows):
        return summary

    appended = warehouse.log.append(landed)
    on_step(APPENDED)
    if merge:
        merge_candidates(warehouse, get_latest_rows(appended), snapshot.snapshot_ts)
        on_step(MERGED)
    return replace(summary, rows_loaded=stats.rows, merged=merge)

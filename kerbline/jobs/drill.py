"""Recovery drill that uses real data to show a pull can recover from a worst-case interruption."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.errors import RunFailed
from kerbline.jobs.ingest import APPENDED, RunSummary, pull
from kerbline.jobs.scheduled import with_retries
from kerbline.jobs.warehouse import Warehouse
from kerbline.models.watermarks import get_watermark
from kerbline.schemas import INSTANT, LONG, TEXT, schema_of
from kerbline.sources.values import create_local_df, compute_aggregates

logger = logging.getLogger(__name__)

_TABLE_STATS_SCHEMA = schema_of(
    moment=TEXT, log_rows=LONG, log_snapshots=LONG, current_rows=LONG, watermark=INSTANT
)


def simulate_interrupted_pull(
    warehouse: Warehouse, records: DataFrame, started_at: datetime, retried_at: datetime
) -> DataFrame:
    """Interrupt a pull between its append and merge, then recover with the standard retry logic.

    Returns table statistics for the stages `before`, `stopped` and `recovered`. A pull that
    fails or finds no records never reaches its append, so all three are identical.
    """
    stats_by_stage = {"before": _collect_table_stats(warehouse)}

    def stop_after_append(step: str) -> None:
        if step == APPENDED:
            raise InterruptedError("The drill stopped the pull after its append.")

    def attempt_pull() -> RunSummary:
        if "stopped" in stats_by_stage:
            return pull(warehouse, records, started_at=retried_at)
        try:
            return pull(
                warehouse, records, started_at=started_at, on_step=stop_after_append
            )
        finally:
            stats_by_stage["stopped"] = _collect_table_stats(warehouse)

    try:
        with_retries(attempt_pull)
    except RunFailed as error:
        logger.error("The drill's pull failed: %s", error)
    stats_by_stage["recovered"] = _collect_table_stats(warehouse)
    rows = [(stage, *stats) for stage, stats in stats_by_stage.items()]
    return create_local_df(warehouse.spark, rows, _TABLE_STATS_SCHEMA)


def _collect_table_stats(warehouse: Warehouse) -> tuple[int, int, int, datetime | None]:
    log_stats = compute_aggregates(
        warehouse.log.read(), rows=F.count("*"), ids=F.count_distinct("snapshot_id")
    )
    watermark = get_watermark(warehouse.watermarks.read())
    return log_stats.rows, log_stats.ids, warehouse.current.read().count(), watermark

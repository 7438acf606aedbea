"""Streaming queries that maintain tables from log rows, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbline import schemas
from kerbline.jobs.incremental import update_history
from kerbline.jobs.merge import merge_candidates
from kerbline.jobs.warehouse import Warehouse
from kerbline.models import history
from kerbline.models.current import is_newer, get_latest_rows
from kerbline.models.marts import enrich_batch, build_snapshot_fact
from kerbline.models.staging import stage
from kerbline.sources.scratch import Scratch
from kerbline.sources.tables import TableLayout, Table
from kerbline.streaming.batches import insert_if_absent, start_foreach_batch

_DELIVERIES_LAYOUT = TableLayout(
    schemas.select_fields(schemas.LOG, *history.SOURCE_COLUMNS),
    day_of=history.UPDATED_AT,
)
_VERSION_FEED_LAYOUT = TableLayout(
    schemas.select_fields(
        schemas.LOG, "incident_id", history.UPDATED_AT, "snapshot_id", "description"
    ),
    day_of=history.UPDATED_AT,
)


def maintain_current(
    warehouse: Warehouse, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each batch into the current table. A stale version never overwrites a newer one."""

    def process_batch(batch_df: DataFrame, token: str) -> None:
        merge_candidates(
            warehouse, get_latest_rows(batch_df), guard=is_newer(), token=token
        )

    return start_foreach_batch(log, warehouse, "maintain_current", process_batch, every)


def maintain_history(
    warehouse: Warehouse, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `dim_incident_history` to match a full rebuild from all rows so far.

    A late-arriving row can turn an earlier no-op update into a version, so the history alone
    is not enough state: every delivered version is also stored in an auxiliary table.
    """
    history_table = warehouse.table("dim_incident_history")
    deliveries_table = warehouse.table("delivered_versions", _DELIVERIES_LAYOUT)

    def process_batch(batch_df: DataFrame, token: str) -> None:
        appended_df = deliveries_table.append(
            history.deduplicate_versions(batch_df), token
        )
        if not history_table.exists():
            history_table.replace(history.build_history(deliveries_table.read()))
            return
        with Scratch(warehouse.spark) as scratch:
            update_history(
                history_table, deliveries_table.read_since, appended_df, scratch
            )

    staged_df = stage(history.drop_undated(log)).select(*history.SOURCE_COLUMNS)
    return start_foreach_batch(
        staged_df, warehouse, "maintain_history", process_batch, every
    )


def enrich_arrivals(
    warehouse: Warehouse, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Join each batch of facts to the stored dimensions and append to the enriched fact table."""

    def process_batch(batch_df: DataFrame, token: str) -> None:
        history_df = warehouse.table("dim_incident_history").read()
        current_df = warehouse.table("dim_incident").read()
        with Scratch(warehouse.spark) as scratch:
            enriched_df = enrich_batch(batch_df, history_df, current_df, scratch)
            warehouse.table("fact_snapshot_enriched").append(enriched_df, token)

    facts_df = build_snapshot_fact(log).select(
        *schemas.SNAPSHOT_COLUMNS, "incident_id", "location_key"
    )
    return start_foreach_batch(
        facts_df, warehouse, "enrich_arrivals", process_batch, every
    )


def version_feed(warehouse: Warehouse) -> Table:
    """Return the output table of `announce_versions`."""
    return warehouse.table("version_feed", _VERSION_FEED_LAYOUT)


def announce_versions(
    warehouse: Warehouse, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each incident version to the feed exactly once, ignoring duplicate deliveries."""

    def process_batch(batch_df: DataFrame, token: str) -> None:
        insert_if_absent(
            version_feed(warehouse), batch_df, [*history.KEY, history.UPDATED_AT], token
        )

    versions_df = history.drop_undated(log).select(*_VERSION_FEED_LAYOUT.schema.names)
    return start_foreach_batch(
        versions_df, warehouse, "announce_versions", process_batch, every
    )

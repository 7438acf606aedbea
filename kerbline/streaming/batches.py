"""Micro-batch processing with exactly-once semantics."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.times import utc_day
from kerbline.jobs.warehouse import Warehouse
from kerbline.sources.scratch import Scratch
from kerbline.sources.tables import Table
from kerbline.sources.values import compute_aggregates


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch(batch_df, token)` for each micro-batch.

    The query resumes from the warehouse checkpoint `checkpoint_name`. `every` is the trigger
    interval, such as "1 minute"; if omitted, the query processes the available data and stops.
    After a crash, Spark replays the last batch with the same idempotency token, which `Table`
    uses to skip writes that are already committed.
    """

    def process_with_token(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{checkpoint_name}")
        .trigger(**trigger)
        .foreachBatch(process_with_token)
        .start()
    )


def insert_if_absent(
    table: Table, batch_df: DataFrame, keys: Sequence[str], token: str
) -> DataFrame:
    """Append one row per key in `batch_df` that is not yet in `table`, and return those rows.

    The table itself holds the deduplication state, so it is not limited by state store capacity.
    It is partitioned by the day of one of the keys, and only the batch's partitions are read.
    """
    deduped_df = batch_df.dropDuplicates(list(keys))
    if not table.exists():
        return table.append(deduped_df, token)
    with Scratch(table.spark) as scratch:
        deduped_df = scratch.keep(deduped_df)
        existing_df = table.read_days(get_day_partitions(table, deduped_df))
        # An anti join cannot broadcast its small left side, but this semi join can broadcast it.
        matched_df = existing_df.join(deduped_df, list(keys), "left_semi")
        return table.append(deduped_df.join(matched_df, list(keys), "left_anti"), token)


def get_day_partitions(table: Table, df: DataFrame) -> list[date]:
    """Return the day partitions of `table` that the rows in `df` belong to."""
    return compute_aggregates(df, days=F.collect_set(utc_day(table.layout.day_of))).days

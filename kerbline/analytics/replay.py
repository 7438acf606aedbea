"""Derive each run's effect on the warehouse from the log, without replaying runs sequentially."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.models.history import KEY, UPDATED_AT, drop_undated
from kerbline.models.snapshots import PULL, turn
from kerbline.operators.ranking import descending_order
from kerbline.operators.timeline import Timeline
from kerbline.sources.scratch import materialize


def count_merge_outcomes(log: DataFrame) -> DataFrame:
    """Count the incidents each snapshot inserts, replaces and ignores when merged in order.

    The target row of a merge is always the latest row from earlier snapshots, so a running
    maximum per incident reproduces the table state.
    """
    merge_order = materialize(log.groupBy("snapshot_id").agg(turn()))
    updates = log.join(merge_order, "snapshot_id").select(
        *KEY, "turn", UPDATED_AT, "snapshot_ts"
    )
    incoming = F.struct(UPDATED_AT, "snapshot_ts")
    existing = F.col("stored")
    outcome = (
        F.when(existing.isNull(), "inserted")
        .when(existing[UPDATED_AT].isNull() | (incoming > existing), "replaced")
        .otherwise("ignored")
    )
    outcome_names = ("inserted", "replaced", "ignored")
    return (
        Timeline.of(
            updates, KEY, "turn", prefer=descending_order(UPDATED_AT, "snapshot_ts")
        )
        .with_greatest_before("stored", incoming)
        .select("turn.snapshot_id", outcome.alias("outcome"))
        .groupBy("snapshot_id")
        .agg(
            *(
                F.count_if(F.col("outcome") == name).alias(name)
                for name in outcome_names
            )
        )
    )


def count_new_and_late_versions(log: DataFrame) -> DataFrame:
    """Count the total, first-seen and out-of-order versions in each snapshot."""
    snapshots = materialize(
        log.groupBy("snapshot_id").agg(
            turn(),
            F.count_distinct(*KEY, UPDATED_AT).alias("versions"),
            F.count_if(F.isnull(UPDATED_AT)).alias("undated_rows"),
        )
    )
    observations = (
        drop_undated(log)
        .join(snapshots, "snapshot_id")
        .select(*KEY, UPDATED_AT, "turn")
    )
    new_version_counts = (
        Timeline.of(observations, KEY, UPDATED_AT, prefer=[F.asc("turn")])
        .with_least_after("overtaken_in", F.col("turn"))
        .select(
            "turn.snapshot_id", (F.col("overtaken_in") < F.col("turn")).alias("is_late")
        )
        .groupBy("snapshot_id")
        .agg(
            F.count("*").alias("new_versions"),
            F.count_if("is_late").alias("out_of_order_versions"),
        )
    )
    return (
        snapshots.join(new_version_counts, "snapshot_id", "left")
        .select(
            "snapshot_id",
            "versions",
            "new_versions",
            "out_of_order_versions",
            "undated_rows",
        )
        .fillna(0)
    )


def track_watermark_changes(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Return the watermark before and after each attempt, flagging rewinds and future values."""
    latest_updates = log.groupBy("snapshot_id").agg(F.max(UPDATED_AT).alias("newest"))
    attempts = runs.join(latest_updates, "snapshot_id", "left").select(
        F.lit(0).alias("feed"),
        F.struct("snapshot_ts", "snapshot_id").alias("turn"),
        F.when(F.col("query_name") == PULL.query_name, F.col("newest")).alias("mark"),
    )
    prev_watermark = F.col("last_set.mark")
    new_watermark = F.coalesce("mark", prev_watermark)
    return (
        Timeline.of(materialize(attempts), ["feed"], "turn")
        .with_greatest_before(
            "last_set", F.when(F.isnotnull("mark"), F.struct("turn", "mark"))
        )
        .with_greatest_before("highest", F.col("mark"))
        .select(
            "turn.snapshot_id",
            prev_watermark.alias("watermark_before"),
            new_watermark.alias("watermark_after"),
            F.coalesce(new_watermark < prev_watermark, F.lit(False)).alias(
                "moved_back"
            ),
            F.coalesce(new_watermark > F.col("turn.snapshot_ts"), F.lit(False)).alias(
                "in_future"
            ),
            F.greatest("highest", "mark").alias("high_watermark"),
        )
    )

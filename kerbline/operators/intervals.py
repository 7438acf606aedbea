"""Interval concurrency counts and event sessionization."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.numbers import floor_div
from kerbline.functions.times import (
    MICROS_PER_SECOND,
    epoch_hour,
    hour_start,
    micros_between,
)
from kerbline.operators.timeline import Timeline

# Width of the time bucket swept by a single task. Must divide an hour evenly.
_SWEEP_MICROS = 10 * MICROS_PER_SECOND
# Hours without events are generated in chunks of this size to bound array length on long gaps.
_HOURS_PER_CHUNK = 10_000


def hourly_concurrency(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return the number of `open` intervals and their `peak` concurrency per key and hour.

    Intervals are half-open, [start, end), and must end after they start. Hours with no open
    intervals are omitted. The sweep line runs at three levels: timestamps within a bucket of a
    few seconds, buckets within an hour, then hours. This bounds the input per task even if most
    intervals start in the same hour, and makes the sweep's cost independent of interval length.
    """
    boundary_events = F.array(
        F.struct(F.col(start_col).alias("instant"), F.lit(1).alias("step")),
        F.struct(F.col(end_col).alias("instant"), F.lit(-1).alias("step")),
    )
    is_hour_boundary = F.col("instant") == hour_start(epoch_hour("instant"))
    deltas = (
        intervals.select(*keys, F.inline(boundary_events))
        .groupBy(*keys, "instant")
        .agg(
            F.sum("step").alias("net"),
            F.sum("step").alias("rise"),
            F.count_if(F.col("step") > 0).alias("begun"),
            F.count_if((F.col("step") < 0) & is_hour_boundary).alias("just_ended"),
        )
    )
    bucket = floor_div(F.unix_micros("instant"), _SWEEP_MICROS)
    hourly = _sweep(
        _sweep(deltas, keys, "stretch", bucket), keys, "hour", epoch_hour("instant")
    )

    hour_window = Window.partitionBy(*keys).orderBy("hour")
    open_at_end = F.col("level")
    open_at_start = F.col("level") - F.col("net")
    carried_over = open_at_start - F.col("just_ended")
    # Forward-fill each hour's closing count through the following hours that have no events.
    last_hour = F.when(open_at_end > 0, F.col("next_hour") - 1).otherwise(F.col("hour"))
    chunk_end = F.least(F.col("step") + (_HOURS_PER_CHUNK - 1), last_hour)
    is_filled = F.col("each_hour") > F.col("hour")
    peak = F.greatest(carried_over, open_at_start + F.col("rise"))
    return (
        hourly.withColumns(
            {
                "level": F.sum("net").over(hour_window),
                "next_hour": F.lead("hour").over(hour_window),
            }
        )
        .withColumn(
            "step", F.explode(F.sequence("hour", last_hour, F.lit(_HOURS_PER_CHUNK)))
        )
        .withColumn("each_hour", F.explode(F.sequence("step", chunk_end)))
        .select(
            *keys,
            hour_start(F.col("each_hour")).alias("hour_start"),
            F.when(is_filled, open_at_end)
            .otherwise(carried_over + F.col("begun"))
            .alias("open"),
            F.when(is_filled, open_at_end).otherwise(peak).alias("peak"),
        )
        .where(F.col("open") > 0)
    )


def bursts(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    member_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Group each key's events into sessions whose consecutive events are at most `max_gap` apart.

    Returns each session's `first` and `last` timestamp and its count of distinct `members`.
    Unlike `session_window`, this distributes a hot key, or one very long session, across tasks.
    """
    keyed_events = events.select(*keys, F.struct(time_col, member_col).alias("_event"))
    event_time = F.col("_event")[time_col]
    within_gap = micros_between("_previous", event_time) <= max_gap // timedelta(
        microseconds=1
    )
    session_start = F.when(within_gap, None).otherwise(event_time)
    return (
        Timeline.of(keyed_events, keys, "_event", prefer=[event_time])
        .with_previous("_previous", event_time)
        .with_greatest_before("_opened", session_start)
        .select(*keys, F.coalesce(session_start, "_opened").alias("first"), "_event.*")
        .groupBy(*keys, "first")
        .agg(
            F.max(time_col).alias("last"), F.count_distinct(member_col).alias("members")
        )
    )


def _sweep(
    deltas: DataFrame, keys: Sequence[str], bucket_col: str, bucket: Column
) -> DataFrame:
    """Aggregate deltas per key and `bucket`; `rise` is the peak relative to the bucket's start."""
    running_window = Window.partitionBy(*keys, bucket_col).orderBy("instant")
    return (
        deltas.withColumn(bucket_col, bucket)
        .withColumn(
            "rise", F.sum("net").over(running_window) - F.col("net") + F.col("rise")
        )
        .groupBy(*keys, bucket_col)
        .agg(
            F.min("instant").alias("instant"),
            F.max("rise").alias("rise"),
            *(F.sum(column).alias(column) for column in ("net", "begun", "just_ended")),
        )
    )

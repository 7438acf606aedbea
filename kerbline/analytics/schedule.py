"""Monitor scheduled loads: extraction windows, late rows, missed days and volume anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.times import (
    epoch_day,
    day_start,
    parse_timestamp,
    seconds_between,
    utc_day,
)
from kerbline.models.extracts import OVERLAP
from kerbline.models.snapshots import BACKFILL, PULL
from kerbline.sources.scratch import materialize

BASELINE_DAYS = 14
MIN_BASELINE_DAYS = 7
ANOMALY_FACTOR = 2


def compute_rerun_sizes(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Return each run's scheduled extraction window with its current record and incident counts.

    Windows start at fixed daily or monthly boundaries, so records are counted once per time
    bucket instead of being joined to every run that covers them.
    """
    bucketed = materialize(
        records.select(
            "id",
            F.trunc(utc_day(parse_timestamp("start_dt")), "month").alias("month"),
            utc_day(parse_timestamp("sys_updated_at") + OVERLAP).alias("day"),
        )
    )
    is_monthly = F.col("run_type") == BACKFILL.run_type
    monthly_sizes = _compute_monthly_sizes(runs.where(is_monthly), bucketed)
    return monthly_sizes.union(
        _compute_daily_sizes(runs.where(~is_monthly), bucketed)
    ).fillna(0)


def _compute_monthly_sizes(runs: DataFrame, bucketed: DataFrame) -> DataFrame:
    sizes = bucketed.groupBy("month").agg(
        F.count("*").alias("records"), F.count_distinct("id").alias("incidents")
    )
    run_month = F.trunc(utc_day("snapshot_ts"), "month")
    return (
        runs.withColumn("month", F.add_months(run_month, -1))
        .join(sizes, "month", "left")
        .select(
            "snapshot_id",
            day_start("month").alias("window_start"),
            day_start(run_month).alias("window_end"),
            "records",
            "incidents",
        )
    )


def _compute_daily_sizes(runs: DataFrame, bucketed: DataFrame) -> DataFrame:
    """Compute daily window sizes. Windows are open-ended, so count incidents by latest update."""
    bucketed = bucketed.where(F.isnotnull("day"))
    record_counts = bucketed.groupBy("day").agg(F.count("*").alias("records"))
    last_updates = (
        bucketed.where(F.isnotnull("id")).groupBy("id").agg(F.max("day").alias("day"))
    )
    incident_counts = last_updates.groupBy("day").agg(F.count("*").alias("incidents"))
    runs = runs.withColumn("day", F.date_sub(utc_day("snapshot_ts"), 1))
    # An unpartitioned window is safe here: there is only one row per calendar day.
    desc_window = Window.orderBy(F.desc("day"))
    sizes = (
        runs.select("day")
        .distinct()
        .join(record_counts.join(incident_counts, "day", "left"), "day", "full")
        .withColumns(
            {name: F.sum(name).over(desc_window) for name in ("records", "incidents")}
        )
    )
    return runs.join(sizes, "day").select(
        "snapshot_id",
        (day_start("day") - OVERLAP).alias("window_start"),
        F.lit(None).cast("timestamp").alias("window_end"),
        "records",
        "incidents",
    )


def count_out_of_window_rows(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Count each pull's rows with an update time before its lower bound or after the run began."""
    pulls = runs.where(F.isnotnull("since_ts"))
    updated = F.col("source_updated_at")
    is_late = updated < F.col("since_ts")
    counts = (
        log.select("snapshot_id", updated)
        .join(pulls, "snapshot_id")
        .groupBy("snapshot_id")
        .agg(
            F.count("*").alias("rows_loaded"),
            F.count_if(is_late).alias("late_rows"),
            F.count_if(updated > F.col("snapshot_ts")).alias("future_rows"),
            F.max(F.when(is_late, seconds_between(updated, "since_ts"))).alias(
                "max_late_seconds"
            ),
        )
    )
    with_empty_runs = pulls.select("snapshot_id").join(counts, "snapshot_id", "left")
    return with_empty_runs.fillna(0, ["rows_loaded", "late_rows", "future_rows"])


def find_schedule_gaps(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Find date ranges in which no daily run wrote to the log, with the attempt count for each."""
    day = epoch_day("snapshot_ts").alias("day")
    is_daily = F.col("run_type") == PULL.run_type
    date_range = runs.select(day).agg(
        F.sequence(F.min("day"), F.max("day")).alias("days")
    )
    attempts = runs.where(is_daily).groupBy(day).agg(F.count("*").alias("attempts"))
    # An unpartitioned window is safe here: there is only one row per calendar day.
    # Gaps and islands: day minus row number is constant across consecutive days.
    gap_id = F.col("day") - F.row_number().over(Window.orderBy("day"))
    return (
        date_range.select(F.explode("days").alias("day"))
        .join(log.where(is_daily).select(day).distinct(), "day", "left_anti")
        .join(attempts, "day", "left")
        .withColumn("stretch", gap_id)
        .groupBy("stretch")
        .agg(
            F.date_from_unix_date(F.min("day")).alias("first_day"),
            F.date_from_unix_date(F.max("day")).alias("last_day"),
            F.count("*").alias("day_count"),
            F.coalesce(F.sum("attempts"), F.lit(0)).alias("attempts"),
        )
        .drop("stretch")
    )


def detect_volume_anomalies(log: DataFrame) -> DataFrame:
    """Classify daily-run row counts as high, low or normal against the prior 14-day median."""
    daily_counts = (
        log.where(F.col("run_type") == PULL.run_type)
        .groupBy(utc_day("snapshot_ts").alias("day"))
        .agg(F.count("*").alias("rows"))
    )
    # Fan out each day's count to that day and to every later day whose baseline includes it.
    exploded = daily_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS)))
    )
    prior_count = F.when(F.col("age") > 0, F.col("rows"))
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    status = (
        F.when(baseline.isNull(), "unknown")
        .when(row_count > baseline * ANOMALY_FACTOR, "high")
        .when(row_count < baseline / ANOMALY_FACTOR, "low")
        .otherwise("normal")
    )
    return (
        exploded.groupBy(F.date_add("day", "age").alias("snapshot_day"))
        .agg(
            F.max(F.when(F.col("age") == 0, F.col("rows"))).alias("row_count"),
            F.when(
                F.count(prior_count) >= MIN_BASELINE_DAYS, F.median(prior_count)
            ).alias("baseline"),
        )
        .where(row_count.isNotNull())
        .withColumn("verdict", status)
    )

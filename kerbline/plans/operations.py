"""Operational reports on ingestion runs and schedule coverage."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics import feed_quality, replay, schedule, sketches
from kerbline.sources.dataset import RUNS, Dataset, Input


def run_windows(spark: SparkSession, inputs: Input) -> DataFrame:
    """Return each run's scheduled window and the volume that a rerun would extract today."""
    data = Dataset.of(spark, inputs)
    return schedule.compute_rerun_sizes(data.table(RUNS), data.records)


def watermark_trail(spark: SparkSession, inputs: Input) -> DataFrame:
    """Track the watermark across all run attempts, flagging rewinds and future timestamps."""
    data = Dataset.of(spark, inputs)
    return replay.track_watermark_changes(data.table(RUNS), data.log)


def merge_outcomes(spark: SparkSession, inputs: Input) -> DataFrame:
    """Count inserted, updated and unchanged incidents per snapshot when merged in order."""
    return replay.count_merge_outcomes(Dataset.of(spark, inputs).log)


def snapshot_novelty(spark: SparkSession, inputs: Input) -> DataFrame:
    """Count the new and redelivered versions in each run."""
    return replay.count_new_and_late_versions(Dataset.of(spark, inputs).log)


def late_arrivals(spark: SparkSession, inputs: Input) -> DataFrame:
    """Count out-of-window rows per pull, to help size the overlap and detect clock skew."""
    data = Dataset.of(spark, inputs)
    return schedule.count_out_of_window_rows(data.table(RUNS), data.log)


def missed_run_gaps(spark: SparkSession, inputs: Input) -> DataFrame:
    """Find date ranges that have no daily run in the log and need to be pulled again."""
    data = Dataset.of(spark, inputs)
    return schedule.find_schedule_gaps(data.table(RUNS), data.log)


def run_volume_anomalies(spark: SparkSession, inputs: Input) -> DataFrame:
    """Compare each day's load volume with the recent baseline."""
    return schedule.detect_volume_anomalies(Dataset.of(spark, inputs).log)


def fault_trend(spark: SparkSession, inputs: Input) -> DataFrame:
    """Count source validation errors by field and month, to show what would block a backfill."""
    return feed_quality.count_field_errors_by_month(Dataset.of(spark, inputs).records)


def null_trend(spark: SparkSession, inputs: Input) -> DataFrame:
    """Compute each log column's daily null rate, to detect when the source stops populating it."""
    return feed_quality.compute_daily_null_rates(Dataset.of(spark, inputs).log)


def approx_active_incidents(spark: SparkSession, inputs: Input) -> DataFrame:
    """Estimate distinct incidents per day and over trailing 7-day and 28-day windows."""
    return sketches.estimate_active_incidents(Dataset.of(spark, inputs).log)


def approx_ingest_lag(spark: SparkSession, inputs: Input) -> DataFrame:
    """Estimate monthly percentiles of the lag between a source update and its ingestion."""
    return sketches.estimate_ingest_lag(Dataset.of(spark, inputs).log)


def approx_heavy_keys(spark: SparkSession, inputs: Input) -> DataFrame:
    """Find the incidents, locations and descriptions that account for at least 1% of log rows."""
    return sketches.find_heavy_hitters(Dataset.of(spark, inputs).log)

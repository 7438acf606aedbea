"""Low-cost approximate metrics over the full log, using mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    utc_day,
    utc_month,
)
from kerbline.models.history import KEY, UPDATED_AT, drop_undated
from kerbline.operators.distributions import heavy_hitters

TRAILING_DAYS = (1, 7, 28)
# 2^14 registers: 16 KB per day and a standard error of 0.8%.
SKETCH_BITS = 14
LAG_PERCENTILES = (50, 90, 99)
# The relative rank error of each percentile is at most 1 / LAG_ACCURACY.
LAG_ACCURACY = 2000


def estimate_active_incidents(log: DataFrame) -> DataFrame:
    """Estimate distinct incidents per snapshot day and over the trailing 7 and 28 days.

    A single log scan builds one HyperLogLog sketch per day; each window unions its daily sketches.
    """
    # Hash ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(*KEY), SKETCH_BITS)
    sketches = log.groupBy(utc_day("snapshot_ts").alias("day")).agg(
        sketch.alias("sketch")
    )
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < days, F.col("sketch")))
        ).alias(f"incidents_{days}d")
        for days in TRAILING_DAYS
    )
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(TRAILING_DAYS) - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("snapshot_day"))
        .agg(*estimates, F.min("age").alias("age"))
        .where(F.col("age") == 0)
        .drop("age")
    )


def estimate_ingest_lag(log: DataFrame) -> DataFrame:
    """Estimate monthly percentiles of the lag between a source update and its first ingestion."""
    lag_seconds = micros_between(UPDATED_AT, "arrived") / MICROS_PER_SECOND
    quantiles = [percentile / 100 for percentile in LAG_PERCENTILES]
    return (
        drop_undated(log)
        .groupBy(*KEY, UPDATED_AT)
        .agg(F.min("snapshot_ts").alias("arrived"))
        .groupBy(utc_month(UPDATED_AT).alias("update_month"))
        .agg(
            F.count("*").alias("versions"),
            F.percentile_approx(lag_seconds, quantiles, LAG_ACCURACY).alias("lags"),
        )
        .withColumns(
            {f"p{p}_seconds": F.col("lags")[i] for i, p in enumerate(LAG_PERCENTILES)}
        )
        .drop("lags")
    )


def find_heavy_hitters(log: DataFrame, k: int = 100) -> DataFrame:
    """Find the incident ids, locations and descriptions that occur in at least 1/k of log rows."""
    frequent_values = heavy_hitters(
        log, ["incident_id", "incident_info", "description"], k
    )
    return frequent_values.withColumnsRenamed(
        {"value": "heavy_value", "count": "estimated_rows"}
    )

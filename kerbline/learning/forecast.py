"""Hourly incident forecasts by area, for crew planning."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.clock import EPOCH, to_utc
from kerbline.functions.geo import OTHER_AREA, QUADRANTS, area
from kerbline.functions.numbers import floor_div
from kerbline.functions.times import epoch_hour, hour_start
from kerbline.sources.scratch import materialize

HOURS_PER_WEEK = 168
# Prior strength: the number of incidents an area needs in an hour of the week for its own data
# to carry the same weight as the citywide weekly seasonality.
PRIOR_INCIDENTS = 200.0

_AREAS = [*QUADRANTS, OTHER_AREA]


def forecast_hours(
    current: DataFrame, start: datetime, hours: int = 2 * HOURS_PER_WEEK
) -> DataFrame:
    """Return the `forecast` and `actual` incident counts per area and hour from `start` onward.

    The gamma-Poisson model is fitted only on earlier incidents. Each area's prior is the
    citywide weekly seasonality scaled by its share of incidents, and its observed counts are
    shrunk toward that prior.
    """
    first_hour = (to_utc(start) - EPOCH) // timedelta(hours=1)
    # Scan the source once; later steps work on one row per area and hour.
    counts = materialize(
        current.where(F.col("start_ts") < EPOCH + timedelta(hours=first_hour + hours))
        .groupBy(area().alias("area"), epoch_hour("start_ts").alias("hour"))
        .agg(F.count("*").alias("actual"))
    )
    areas = F.explode(F.lit(_AREAS)).alias("area")
    horizon = current.sparkSession.range(
        first_hour, first_hour + hours, numPartitions=1
    ).toDF("hour")
    return (
        horizon.select(
            areas, "hour", F.pmod("hour", F.lit(HOURS_PER_WEEK)).alias("slot")
        )
        .join(counts, ["area", "hour"], "left")
        .join(
            _estimate_weekly_rates(counts.where(F.col("hour") < first_hour)),
            ["area", "slot"],
            "left",
        )
        .select(
            "area", hour_start(F.col("hour")).alias("hour_start"), "actual", "forecast"
        )
        .fillna(0)
    )


def _estimate_weekly_rates(hourly_counts: DataFrame) -> DataFrame:
    """Estimate the expected incident count per area and `slot` (hour of the week)."""
    # Days without incidents are treated as feed outages and excluded, to avoid diluting the rates.
    day_counts = (
        hourly_counts.select(floor_div(F.col("hour"), 24).alias("day"))
        .groupBy(F.pmod("day", F.lit(7)).alias("weekday"))
        .agg(F.count_distinct("day").alias("days"))
    )
    observed = (
        hourly_counts.groupBy(F.pmod("hour", F.lit(HOURS_PER_WEEK)).alias("slot"))
        .pivot("area", _AREAS)
        .sum("actual")
        .unpivot("slot", _AREAS, "area", "seen")
        .fillna(0)
    )

    by_area = Window.partitionBy("area")
    by_slot = Window.partitionBy("slot")
    # Every slot has a row for every area, so its area totals sum to the citywide total.
    area_share = F.col("area_total") / F.sum("area_total").over(by_slot)
    expected = F.sum("seen").over(by_slot) * area_share
    smoothed_ratio = (F.col("seen") + PRIOR_INCIDENTS) / (expected + PRIOR_INCIDENTS)
    return (
        observed.withColumn("area_total", F.sum("seen").over(by_area))
        .withColumn("weekday", floor_div(F.col("slot"), 24))
        .join(day_counts, "weekday")
        .select(
            "area",
            "slot",
            (expected * smoothed_ratio / F.col("days")).alias("forecast"),
        )
    )

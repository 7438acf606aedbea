"""Dashboard reports on incident timing, location and duration, built from the current table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.geo import area, known_quadrant
from kerbline.functions.text import is_blank, normalize_whitespace
from kerbline.functions.times import epoch_hour, seconds_between, utc_day, utc_month
from kerbline.models.staging import filter_located, with_location
from kerbline.operators.distributions import exact_percentiles
from kerbline.operators.intervals import hourly_concurrency
from kerbline.operators.ranking import rank_by_count, top_per_key
from kerbline.sources.scratch import materialize
from kerbline.sources.values import create_local_df

ALL = "ALL"
UNKNOWN_MONTH = "UNKNOWN"


def compute_daily_trend(current: DataFrame) -> DataFrame:
    """Count incidents per area and start day, with zero-filled gaps and a 7-day moving average."""
    # Scan the input once; later steps only process one row per area and day.
    daily_counts = materialize(
        _filter_with_start_time(current)
        .groupBy(area().alias("area"), utc_day("start_ts").alias("start_day"))
        .agg(F.count("*").alias("incidents"), _sum_reports().alias("total_count"))
    )
    date_range = daily_counts.agg(
        F.sequence(F.min("start_day"), F.max("start_day"))
    ).scalar()
    areas = daily_counts.select("area").distinct().withColumn("days", date_range)
    date_spine = areas.select("area", F.explode("days").alias("start_day"))
    window_7d = Window.partitionBy("area").orderBy("start_day").rowsBetween(-6, 0)
    return (
        date_spine.join(daily_counts, ["area", "start_day"], "left")
        .fillna(0)
        .withColumn("mean_7d", F.avg("incidents").over(window_7d))
    )


def compute_weekly_profile(current: DataFrame) -> DataFrame:
    """Count incidents per area, ISO weekday and start hour, with their share of the area total."""
    return (
        _filter_with_start_time(current)
        .groupBy(
            area().alias("area"),
            (F.weekday(utc_day("start_ts")) + 1).alias("iso_weekday"),
            F.pmod(epoch_hour("start_ts"), F.lit(24)).cast("int").alias("start_hour"),
        )
        .agg(F.count("*").alias("incidents"))
        .withColumn(
            "area_share",
            F.col("incidents") / F.sum("incidents").over(Window.partitionBy("area")),
        )
    )


def compute_monthly_summary(current: DataFrame) -> DataFrame:
    """Count incidents, reports and distinct locations by month and area. Label subtotals ALL."""
    group_cols = ["start_month", "area"]
    month = F.coalesce(utc_month("start_ts"), F.lit(UNKNOWN_MONTH))
    # Pre-aggregate by grid cell because the cube expands each input row into four.
    cell_counts = (
        with_location(current)
        .groupBy(month.alias("start_month"), area().alias("area"), "location_key")
        .agg(F.count("*").alias("incidents"), _sum_reports().alias("total_count"))
    )
    totals = cell_counts.cube(*group_cols).agg(
        F.sum("incidents").alias("incidents"),
        F.sum("total_count").alias("total_count"),
        F.count_distinct("location_key").alias("locations"),
    )
    # Spark's cube omits the grand total on empty input, so add a zero row to guarantee one.
    zero_row = create_local_df(
        current.sparkSession, [(None, None, 0, 0, 0)], totals.schema
    )
    return (
        totals.union(zero_row)
        .groupBy(*group_cols)
        .sum()
        .toDF(*totals.columns)
        .fillna(ALL)
    )


def get_top_cells(current: DataFrame, limit: int = 10) -> DataFrame:
    """Return the grid cells with the most incidents in each month and quadrant."""
    cell_counts = (
        filter_located(
            _filter_with_start_time(current).where(known_quadrant().isNotNull())
        )
        .groupBy(
            utc_month("start_ts").alias("start_month"),
            known_quadrant().alias("quadrant"),
            "location_key",
            F.col("latitude_bucket").alias("latitude"),
            F.col("longitude_bucket").alias("longitude"),
        )
        .agg(F.count("*").alias("incidents"))
    )
    group_cols = ["start_month", "quadrant"]
    order_by = [F.desc("incidents"), F.asc("location_key")]
    return top_per_key(cell_counts, group_cols, order_by, limit, "place").select(
        *group_cols, "place", "location_key", "latitude", "longitude", "incidents"
    )


def rank_roads(current: DataFrame) -> DataFrame:
    """Rank all roads by incident count, using the first road in "X and Y" or "X near Y"."""
    road = F.split(F.lower(normalize_whitespace("incident_info")), " (?:and|near) ", 2)[
        0
    ]
    road_counts = (
        current.where(~is_blank("incident_info"))
        .groupBy(road.alias("road"))
        .agg(F.count("*").alias("incidents"), F.max("start_ts").alias("last_start_ts"))
    )
    return rank_by_count(materialize(road_counts), "incidents", "place")


def compute_duration_stats(current: DataFrame) -> DataFrame:
    """Compute the median, p90 and mean seconds from start to last report, per month and area."""
    durations = current.where(F.col("modified_ts") >= F.col("start_ts")).select(
        utc_month("start_ts").alias("start_month"),
        area().alias("area"),
        seconds_between("start_ts", "modified_ts").alias("seconds"),
    )
    percentiles = {"median_seconds": 50, "p90_seconds": 90}
    summary = exact_percentiles(
        durations, ["start_month", "area"], "seconds", percentiles
    )
    return summary.withColumnsRenamed({"count": "incidents", "mean": "mean_seconds"})


def compute_hourly_concurrency(current: DataFrame) -> DataFrame:
    """Count incidents open at any point in each hour and their peak concurrency, per area."""
    intervals = current.where(F.col("modified_ts") > F.col("start_ts")).withColumn(
        "area", area()
    )
    concurrency = hourly_concurrency(intervals, ["area"], "start_ts", "modified_ts")
    return concurrency.withColumnsRenamed(
        {"open": "open_incidents", "peak": "peak_open"}
    )


def _filter_with_start_time(current: DataFrame) -> DataFrame:
    return current.where(F.isnotnull("start_ts"))


def _sum_reports() -> Column:
    return F.coalesce(F.sum("count"), F.lit(0))

"""Star schema queries: staging views, individual marts and the full refresh."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.times import utc_day
from kerbline.jobs import refresh
from kerbline.jobs.warehouse import MARTS, Warehouse
from kerbline.models.staging import filter_located, stage, with_location
from kerbline.plans.calendar import CHECK_RUN, DAILY_RUN
from kerbline.sources.dataset import Dataset, Input

# Column used for each mart's distinct ID count. Unlisted marts use incident_id.
_ID_COLUMNS = {"dim_location": "location_key", "run_log": "snapshot_id"}


def _build_mart(spark: SparkSession, inputs: Input, mart: str) -> DataFrame:
    warehouse = Warehouse.over(Dataset.of(spark, inputs))
    return getattr(refresh.build_marts(warehouse, [mart], DAILY_RUN), mart)


def _summarize_mart(warehouse: Warehouse, mart: str) -> DataFrame:
    df = warehouse.table(mart).read()
    time_column = MARTS[mart].day_of
    day_count = (
        F.count_distinct(utc_day(time_column))
        if time_column in df.columns
        else F.lit(None)
    )
    return df.select(
        F.lit(mart).alias("mart"),
        F.count("*").alias("row_count"),
        F.count_distinct(_ID_COLUMNS.get(mart, "incident_id")).alias("id_count"),
        day_count.cast("long").alias("day_count"),
    )


def stage_bronze(spark: SparkSession, inputs: Input) -> DataFrame:
    """Return the bronze log with location text trimmed and quadrants uppercased."""
    return stage(Dataset.of(spark, inputs).log)


def stage_current(spark: SparkSession, inputs: Input) -> DataFrame:
    """Return the current table with location text trimmed and quadrants uppercased."""
    return stage(Dataset.of(spark, inputs).current)


def location_key_current(spark: SparkSession, inputs: Input) -> DataFrame:
    """Add the grid cell and location key to the staged current table (null without a location)."""
    return with_location(stage_current(spark, inputs))


def location_key_snapshot(spark: SparkSession, inputs: Input) -> DataFrame:
    """Return staged log rows that have a location, with location key and unrounded coordinates."""
    return filter_located(stage_bronze(spark, inputs)).drop(
        "incident_info",
        "description",
        "source_row_id",
        "source_version",
        "latitude_bucket",
        "longitude_bucket",
    )


def dim_incident(spark: SparkSession, inputs: Input) -> DataFrame:
    """Build the dimension holding each incident's current location text and description."""
    return _build_mart(spark, inputs, "dim_incident")


def dim_incident_history(spark: SparkSession, inputs: Input) -> DataFrame:
    """Build the SCD Type 2 history of each incident's location text and description."""
    return _build_mart(spark, inputs, "dim_incident_history")


def dim_location(spark: SparkSession, inputs: Input) -> DataFrame:
    """Build one row per grid cell (quadrant and 3-decimal coordinates) in the current table."""
    return _build_mart(spark, inputs, "dim_location")


def fact_incident(spark: SparkSession, inputs: Input) -> DataFrame:
    """Build one fact row per incident, with its location key, timestamps, count and lineage."""
    return _build_mart(spark, inputs, "fact_incident")


def fact_incident_snapshot(spark: SparkSession, inputs: Input) -> DataFrame:
    """Build one fact row per log row that has a location, with its point-in-time location key."""
    return _build_mart(spark, inputs, "fact_incident_snapshot")


def fact_snapshot_enriched(spark: SparkSession, inputs: Input) -> DataFrame:
    """Build the main mart, which holds each incident's attributes as of each snapshot."""
    return _build_mart(spark, inputs, "fact_snapshot_enriched")


def run_log(spark: SparkSession, inputs: Input) -> DataFrame:
    """Build one row per ingestion run with row count, distinct incidents and update time range."""
    return _build_mart(spark, inputs, "run_log")


def refresh_marts(
    spark: SparkSession, inputs: Input, now: datetime = CHECK_RUN
) -> DataFrame:
    """Write and validate all seven marts, then return their row, distinct ID and day counts."""
    warehouse = Warehouse.over(Dataset.of(spark, inputs))
    refresh.refresh(warehouse, built_at=DAILY_RUN, checked_at=now)
    return reduce(DataFrame.union, (_summarize_mart(warehouse, mart) for mart in MARTS))

"""Machine learning and forecasting queries. Predictions are returned with held-out actuals."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbline.clock import to_utc
from kerbline.learning.forecast import forecast_hours
from kerbline.learning.incident_types import cluster_incident_types
from kerbline.learning.long_incidents import score_long_incidents
from kerbline.learning.quadrants import predict_quadrants
from kerbline.learning.zones import response_zones
from kerbline.sources.dataset import Dataset, Input

# Incidents that start at or after this time are held out of training.
HOLDOUT_START = to_utc("2026-02-01T00:00")


def learn_missing_quadrant(
    spark: SparkSession, inputs: Input, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict each incident's quadrant from its coordinates, alongside the reported quadrant."""
    return predict_quadrants(Dataset.of(spark, inputs).current, holdout_start)


def learn_long_incidents(
    spark: SparkSession, inputs: Input, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Return each held-out incident's probability of lasting over an hour and its actual label."""
    return score_long_incidents(Dataset.of(spark, inputs).current, holdout_start)


def forecast_hourly_incidents(
    spark: SparkSession, inputs: Input, start: datetime = HOLDOUT_START
) -> DataFrame:
    """Return forecast and actual incident counts per area and hour over a two-week horizon."""
    return forecast_hours(Dataset.of(spark, inputs).current, start)


def cluster_response_zones(spark: SparkSession, inputs: Input) -> DataFrame:
    """Cluster incidents into eight zones and return each incident's zone and its centroid."""
    return response_zones(Dataset.of(spark, inputs).current)


def learn_incident_types(spark: SparkSession, inputs: Input) -> DataFrame:
    """Cluster incidents into types by description, for use as a dashboard filter."""
    return cluster_incident_types(Dataset.of(spark, inputs).current)

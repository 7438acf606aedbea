"""Incident reports: trends, locations, durations, changes and linkage."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics import dashboards, evolution, linkage
from kerbline.models.marts import StarSchema
from kerbline.sources.dataset import Dataset, Input


def daily_area_trend(spark: SparkSession, inputs: Input) -> DataFrame:
    """Return gap-filled daily incident counts per area, with a seven-day moving average."""
    return dashboards.compute_daily_trend(Dataset.of(spark, inputs).current)


def hour_of_week_profile(spark: SparkSession, inputs: Input) -> DataFrame:
    """Return the distribution of incident starts by hour of week for each area."""
    return dashboards.compute_weekly_profile(Dataset.of(spark, inputs).current)


def monthly_area_summary(spark: SparkSession, inputs: Input) -> DataFrame:
    """Count incidents, reports and locations by month and area, with subtotals."""
    return dashboards.compute_monthly_summary(Dataset.of(spark, inputs).current)


def top_locations(spark: SparkSession, inputs: Input) -> DataFrame:
    """Return the top ten cells by incident count for each month and quadrant."""
    return dashboards.get_top_cells(Dataset.of(spark, inputs).current)


def road_ranking(spark: SparkSession, inputs: Input) -> DataFrame:
    """Rank all roads by incident count."""
    return dashboards.rank_roads(Dataset.of(spark, inputs).current)


def duration_percentiles(spark: SparkSession, inputs: Input) -> DataFrame:
    """Return the exact median, 90th percentile and mean incident duration per month and area."""
    return dashboards.compute_duration_stats(Dataset.of(spark, inputs).current)


def open_incidents_by_hour(spark: SparkSession, inputs: Input) -> DataFrame:
    """Return the open incident count and peak concurrency per hour and area."""
    return dashboards.compute_hourly_concurrency(Dataset.of(spark, inputs).current)


def incident_lifecycle(spark: SparkSession, inputs: Input) -> DataFrame:
    """Summarize the log into one lifecycle row per incident."""
    return evolution.summarize_lifecycles(Dataset.of(spark, inputs).log)


def description_transitions(spark: SparkSession, inputs: Input) -> DataFrame:
    """Return the transitions between descriptions, with their frequency and elapsed time."""
    return evolution.transitions(Dataset.of(spark, inputs).log)


def incident_moves(spark: SparkSession, inputs: Input) -> DataFrame:
    """Return the time and distance of incident location changes, which orphan older facts."""
    return evolution.find_location_changes(Dataset.of(spark, inputs).log)


def asof_versus_current(spark: SparkSession, inputs: Input) -> DataFrame:
    """Count incidents per snapshot day whose as-of text or location has since changed."""
    dataset = Dataset.of(spark, inputs)
    return evolution.compare_snapshots_to_current(
        StarSchema(dataset.log, dataset.current)
    )


def dim_location_observed(spark: SparkSession, inputs: Input) -> DataFrame:
    """Build a location dimension of all observed cells, both historical and current."""
    dataset = Dataset.of(spark, inputs)
    return evolution.get_observed_locations(StarSchema(dataset.log, dataset.current))


def nearby_incident_pairs(spark: SparkSession, inputs: Input) -> DataFrame:
    """Find pairs of incidents within 250 metres and 30 minutes of each other."""
    return linkage.find_nearby_pairs(Dataset.of(spark, inputs).current)


def knock_on_chains(spark: SparkSession, inputs: Input) -> DataFrame:
    """Trace each likely secondary incident to the root incident of its chain."""
    return linkage.find_incident_chains(Dataset.of(spark, inputs).current)


def incident_identity_groups(spark: SparkSession, inputs: Input) -> DataFrame:
    """Group incident ids that refer to the same event, linked by shared source rows."""
    return linkage.resolve_identity_groups(Dataset.of(spark, inputs).log)


def hotspot_zones(spark: SparkSession, inputs: Input) -> DataFrame:
    """Cluster adjacent cells with high incident counts into zones, such as main-road corridors."""
    return linkage.find_hotspots(Dataset.of(spark, inputs).current)

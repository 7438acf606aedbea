"""Reports on how incidents change over their lifecycle, built from the log and version history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import haversine_distance_m, has_position
from kerbline.functions.times import MICROS_PER_SECOND, micros_between, utc_day
from kerbline.models.history import (
    DELIVERY_COLUMNS,
    KEY,
    UPDATED_AT,
    detect_attribute_changes,
    build_version_timeline,
)
from kerbline.models.marts import StarSchema
from kerbline.models.staging import with_location


def summarize_lifecycles(log: DataFrame) -> DataFrame:
    """Return one row per incident summarizing its observations, versions and locations."""
    observation_stats = (
        with_location(log)
        .groupBy(*KEY)
        .agg(
            *_first_and_last_seen(),
            F.count("*").alias("observations"),
            F.count_distinct("snapshot_id").alias("snapshots"),
            F.count_distinct("location_key").alias("locations"),
        )
    )
    version_stats = (
        detect_attribute_changes(log)
        .select(*KEY, UPDATED_AT, "description")
        .groupBy(*KEY)
        .agg(
            F.count("*").alias("history_versions"),
            F.min_by("description", UPDATED_AT).alias("first_description"),
            F.max_by("description", UPDATED_AT).alias("last_description"),
        )
    )
    return observation_stats.join(version_stats, KEY, "left").select(
        *KEY,
        "first_seen",
        "last_seen",
        "observations",
        "snapshots",
        F.coalesce("history_versions", F.lit(0)).alias("history_versions"),
        "locations",
        "first_description",
        "last_description",
    )


def transitions(log: DataFrame) -> DataFrame:
    """Count transitions between descriptions in the history, with the mean time to transition."""
    return (
        detect_attribute_changes(log)
        .with_next("after", F.struct(UPDATED_AT, "description"))
        .where(F.col("description") != F.col("after.description"))
        .select(
            *KEY,
            F.col("description").alias("from_description"),
            F.col("after.description").alias("to_description"),
            micros_between(UPDATED_AT, F.col("after")[UPDATED_AT]).alias("micros"),
        )
        .groupBy("from_description", "to_description")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct(*KEY).alias("incidents"),
            (F.avg("micros") / MICROS_PER_SECOND).alias("mean_seconds"),
        )
    )


def find_location_changes(log: DataFrame) -> DataFrame:
    """Return updates whose coordinates differ from the incident's last known position."""
    position = F.struct("latitude", "longitude")
    prev_position = F.col("before")
    return (
        build_version_timeline(
            log.select(*KEY, UPDATED_AT, *DELIVERY_COLUMNS, "longitude", "latitude")
        )
        .where(has_position())
        .with_previous("before", position)
        .where(prev_position != position)
        .select(
            *KEY,
            UPDATED_AT,
            prev_position["latitude"].alias("from_latitude"),
            prev_position["longitude"].alias("from_longitude"),
            "latitude",
            "longitude",
            haversine_distance_m(prev_position, position).alias("distance_m"),
        )
    )


def compare_snapshots_to_current(star: StarSchema) -> DataFrame:
    """Count incidents whose description or location has changed, per snapshot day and run type."""
    group_cols = ["snapshot_day", "run_type"]
    snapshot_states = star.fact_snapshot_enriched.select(
        utc_day("snapshot_ts").alias("snapshot_day"),
        "run_type",
        *KEY,
        "description_asof",
        "location_key",
    ).distinct()
    current_states = with_location(star.silver_incidents).select(
        *KEY, F.struct("description", "location_key").alias("today")
    )
    flags = {
        "reworded": F.isnotnull("today")
        & ~F.equal_null("description_asof", "today.description"),
        "moved": F.col("location_key") != F.col("today.location_key"),
        "not_current": F.isnull("today"),
    }
    return (
        snapshot_states.join(current_states, KEY, "left")
        .groupBy(*group_cols, *KEY)
        .agg(*(F.bool_or(flag).alias(name) for name, flag in flags.items()))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("incidents"),
            *(F.count_if(name).alias(name) for name in flags),
        )
    )


def get_observed_locations(star: StarSchema) -> DataFrame:
    """Return every grid cell in the log or the current table, so that no fact row is orphaned."""
    observed = star.fact_incident_snapshot.groupBy("location_key").agg(
        *_first_and_last_seen(), F.count_distinct(*KEY).alias("incidents")
    )
    current = star.dim_location.select("location_key", F.lit(True).alias("in_current"))
    return observed.join(current, "location_key", "full").fillna(
        {"incidents": 0, "in_current": False}
    )


def _first_and_last_seen() -> list[Column]:
    return [
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
    ]

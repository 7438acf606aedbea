"""Link related incidents by spatial proximity, temporal proximity or entity resolution."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import cell_index, haversine_distance_m, has_position
from kerbline.functions.times import seconds_between
from kerbline.operators.graph import connected_components, trace_roots
from kerbline.operators.proximity import find_latest_nearby, nearby_pairs
from kerbline.sources.scratch import materialize

MAX_DISTANCE_METRES = 250.0
MAX_TIME_GAP = timedelta(minutes=30)
MIN_HOTSPOT_INCIDENTS = 5

# A cell id is lat_cell * _GRID_ROW_STRIDE + lon_cell. The stride far exceeds the 360,001 cells
# around the earth, so ids sort by (lat_cell, lon_cell) and adjacency never wraps between rows.
_GRID_ROW_STRIDE = 1_000_000


def find_nearby_pairs(
    current: DataFrame,
    radius_m: float = MAX_DISTANCE_METRES,
    max_gap: timedelta = MAX_TIME_GAP,
) -> DataFrame:
    """Find incident pairs close in space and time: likely secondary incidents or duplicates."""
    first, second = F.col("first"), F.col("second")
    return nearby_pairs(_select_geolocated_events(current), radius_m, max_gap).select(
        first["id"].alias("first_id"),
        second["id"].alias("second_id"),
        haversine_distance_m(first, second).alias("distance_m"),
        seconds_between(first["time"], second["time"]).alias("gap_seconds"),
    )


def find_incident_chains(
    current: DataFrame,
    radius_m: float = MAX_DISTANCE_METRES,
    max_gap: timedelta = MAX_TIME_GAP,
) -> DataFrame:
    """Link each secondary incident to its latest nearby predecessor and the root of its chain."""
    parent_links = find_latest_nearby(
        _select_geolocated_events(current), radius_m, max_gap
    ).select(
        F.col("second.id").alias("node"),
        F.col("first.id").alias("parent"),
        "second.time",
    )
    return trace_roots(parent_links, "time").toDF(
        "incident_id", "parent_id", "root_id", "depth"
    )


def resolve_identity_groups(log: DataFrame) -> DataFrame:
    """Group incident ids that are linked, directly or transitively, by shared source rows."""
    id_pairs = materialize(
        log.where(F.col("incident_id") != "")
        .select("incident_id", "source_row_id")
        .distinct()
    )
    # Linking each incident to its source row's minimum id gives the same components as all pairs.
    shared_rows = materialize(
        id_pairs.where(F.col("source_row_id") != "")
        .groupBy("source_row_id")
        .agg(F.min("incident_id").alias("b"), F.count("*").alias("incidents"))
        .where(F.col("incidents") > 1)
    )
    edges = id_pairs.join(shared_rows, "source_row_id").withColumnRenamed(
        "incident_id", "a"
    )
    components = connected_components(edges).toDF(
        "incident_id", "group_id", "group_size"
    )
    return (
        id_pairs.select("incident_id")
        .distinct()
        .join(components, "incident_id", "left")
        .select(
            "incident_id",
            F.coalesce("group_id", "incident_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def find_hotspots(
    current: DataFrame, min_incidents: int = MIN_HOTSPOT_INCIDENTS
) -> DataFrame:
    """Return each dense grid cell with its zone, a connected component of adjacent dense cells."""
    dense_cells = materialize(
        current.where(has_position())
        .groupBy(
            cell_index("latitude").cast("long").alias("lat_cell"),
            cell_index("longitude").cast("long").alias("lon_cell"),
        )
        .agg(F.count("*").alias("incidents"))
        .where(F.col("incidents") >= min_incidents)
        .withColumn("node", F.col("lat_cell") * _GRID_ROW_STRIDE + F.col("lon_cell"))
    )
    # Emit each edge from its lower cell id. Offset 0 adds a self-loop to retain isolated cells.
    neighbours = F.array(
        *(
            F.col("node") + offset
            for offset in (
                0,
                1,
                _GRID_ROW_STRIDE - 1,
                _GRID_ROW_STRIDE,
                _GRID_ROW_STRIDE + 1,
            )
        )
    )
    edges = dense_cells.select(
        F.col("node").alias("a"), F.explode(neighbours).alias("b")
    ).join(dense_cells.select(F.col("node").alias("b")), "b", "left_semi")
    cells = dense_cells.join(connected_components(edges).drop("size"), "node")
    zones = cells.groupBy("component").agg(
        F.min_by("lat_cell", "node").alias("zone_lat_cell"),
        F.min_by("lon_cell", "node").alias("zone_lon_cell"),
        F.count("*").alias("zone_cells"),
        F.sum("incidents").alias("zone_incidents"),
    )
    return cells.join(materialize(zones), "component").drop("node", "component")


def _select_geolocated_events(current: DataFrame) -> DataFrame:
    return current.where(F.isnotnull("start_ts") & has_position()).select(
        F.col("incident_id").alias("id"),
        F.col("start_ts").alias("time"),
        "latitude",
        "longitude",
    )

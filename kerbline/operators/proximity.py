"""Spatiotemporal proximity joins using a spherical grid index.

Events have the columns `id` (unique), `time`, `latitude` and `longitude`, and are ordered by
time, then id. The grid has latitude bands of equal height, each divided into cells according to
its circumference, so it works across the antimeridian and at the poles.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import EARTH_RADIUS_M, haversine_distance_m
from kerbline.functions.numbers import floor_div
from kerbline.functions.times import micros_between
from kerbline.operators.as_of import as_of_join
from kerbline.operators.hot_keys import MAX_SLICES, HotKeys
from kerbline.operators.ranking import first_per_key
from kerbline.operators.timeline import Timeline
from kerbline.sources.scratch import materialize
from kerbline.sources.values import compute_aggregates

# A (cell, slot) bucket with more events than this is hot: `find_latest_nearby` uses an as-of join.
CROWD_SIZE = 32
# Target number of events per salt value when `nearby_pairs` splits a hot bucket.
PART_SIZE = 200

# Relative tolerance for rounding errors at cell boundaries.
_TOLERANCE = 1e-6
_BUCKET_KEYS = ["cell", "slot"]


def nearby_pairs(events: DataFrame, radius_m: float, max_gap: timedelta) -> DataFrame:
    """Return unique event pairs within `radius_m` and `max_gap` as structs `first` and `second`.

    An equi-join on cell and time slot produces about ten candidates per match. The pair count
    is quadratic in bucket size, so hot buckets are salted: the earlier events are assigned a
    salt value, and the later ones are replicated across all salt values.
    """
    firsts, seconds = _build_join_sides(
        _assign_buckets(events, radius_m, max_gap), events, radius_m, max_gap
    )
    num_salts = F.ceil(F.count("*") / PART_SIZE).alias("parts")
    hot_buckets = firsts.groupBy(*_BUCKET_KEYS).agg(num_salts).where("parts > 1")
    if hot_buckets.isEmpty():
        return _join_nearby(firsts, seconds, _BUCKET_KEYS, radius_m, max_gap)

    hot_buckets, join_keys = materialize(hot_buckets), [*_BUCKET_KEYS, "part"]
    # Use an explicit count: salted partitions are small in bytes, so AQE would coalesce them.
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions += min(
        compute_aggregates(hot_buckets, parts=F.sum("parts")).parts, MAX_SLICES
    )

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        df = df.join(hot_buckets, _BUCKET_KEYS, "left").fillna({"parts": 1})
        return (
            df.withColumn("part", salt)
            .drop("parts")
            .repartition(num_partitions, *join_keys)
        )

    firsts = salt_and_repartition(firsts, F.pmod(F.xxhash64("first.id"), "parts"))
    seconds = salt_and_repartition(
        seconds, F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    return _join_nearby(firsts, seconds, join_keys, radius_m, max_gap)


def find_latest_nearby(
    events: DataFrame, radius_m: float, max_gap: timedelta
) -> DataFrame:
    """Return the `nearby_pairs` row with the latest `first` for each `second`.

    The cost is linear in the number of events. Sparse buckets produce few candidate pairs and
    are joined directly. That would be quadratic for hot buckets, so their events are matched
    only to the next event in each nearby cell.
    """
    bucketed = _assign_buckets(events, radius_m, max_gap)
    hot_buckets = materialize(
        bucketed.groupBy(*_BUCKET_KEYS).count().where(F.col("count") > CROWD_SIZE)
    )
    sparse_sides = _build_join_sides(
        bucketed.join(hot_buckets, _BUCKET_KEYS, "left_anti"), events, radius_m, max_gap
    )
    pairs = _join_nearby(*sparse_sides, _BUCKET_KEYS, radius_m, max_gap)
    if not hot_buckets.isEmpty():
        hot_events = bucketed.join(hot_buckets, _BUCKET_KEYS, "left_semi")
        pairs = pairs.union(_with_next_per_cell(hot_events, events, radius_m, max_gap))
    pairs = pairs.withColumn("id", F.col("second.id"))
    return first_per_key(pairs, ["id"], [F.desc("first")]).drop("id")


def _assign_buckets(
    events: DataFrame, radius_m: float, max_gap: timedelta
) -> DataFrame:
    return _assign_cell(events, 2 * radius_m).withColumn("slot", _time_slot(max_gap))


def _build_join_sides(
    bucketed: DataFrame, events: DataFrame, radius_m: float, max_gap: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Replicate `_assign_buckets` output and `events` so each nearby pair shares one bucket."""
    slots = F.explode(F.array("slot", F.col("slot") + 1))
    firsts = bucketed.select("cell", slots.alias("slot"), _event().alias("first"))
    seconds = _explode_nearby_cells(events, 2 * radius_m, radius_m).select(
        "cell", _time_slot(max_gap).alias("slot"), _event().alias("second")
    )
    return firsts, seconds


def _join_nearby(
    firsts: DataFrame,
    seconds: DataFrame,
    keys: list[str],
    radius_m: float,
    max_gap: timedelta,
) -> DataFrame:
    # Force a sort-merge join: Spark's size estimate ignores exploded rows, so it might broadcast.
    pairs = firsts.hint("merge").join(seconds, keys)
    return pairs.where(_are_near(radius_m, max_gap)).select("first", "second")


def _with_next_per_cell(
    firsts: DataFrame, events: DataFrame, radius_m: float, max_gap: timedelta
) -> DataFrame:
    """Match each row of `firsts` to the next event in every nearby cell, if within both limits.

    Cells are sized so that any two events in the same cell are within `radius_m`. An event can
    therefore be the latest predecessor of only the next event per cell, found by an as-of join.
    """
    cell_size_m = radius_m / math.sqrt(2) * (1 - _TOLERANCE)
    columns = "cell", F.struct("time", "id").alias("order"), "latitude", "longitude"
    probes = _explode_nearby_cells(firsts, cell_size_m, radius_m).select(*columns)
    cell_events = _assign_cell(events, cell_size_m).select(*columns)
    hot_cells = HotKeys.find(probes.union(cell_events), ["cell"], "order")
    intervals = (
        Timeline.of(cell_events, ["cell"], "order", hot_keys=hot_cells)
        .with_previous("valid_from", F.col("order"))
        .select(
            "cell",
            "valid_from",
            F.col("order").alias("valid_to"),
            "latitude",
            "longitude",
        )
    )
    pairs = as_of_join(
        probes, ["cell"], "order", {"next": intervals}, hot_cells
    ).select(
        F.struct("order.*", "latitude", "longitude").alias("first"),
        F.struct("next.valid_to.*", "next.latitude", "next.longitude").alias("second"),
    )
    return pairs.where(_are_near(radius_m, max_gap))


def _time_slot(max_gap: timedelta) -> Column:
    return floor_div(F.unix_micros("time"), max(_to_micros(max_gap), 1))


def _event() -> Column:
    return F.struct("time", "id", "latitude", "longitude")


def _are_near(radius_m: float, max_gap: timedelta) -> Column:
    first, second = F.col("first"), F.col("second")
    return (
        (micros_between(first["time"], second["time"]) <= _to_micros(max_gap))
        & (first < second)
        & (haversine_distance_m(first, second) <= radius_m)
    )


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _metres_to_degrees(metres: float) -> float:
    return math.degrees(metres / EARTH_RADIUS_M)


def _assign_cell(events: DataFrame, cell_size_m: float) -> DataFrame:
    """Add the grid `cell` containing each event. No cell edge is longer than `cell_size_m`."""
    banded = _with_band(
        events,
        F.floor(F.col("latitude") / _metres_to_degrees(cell_size_m)),
        cell_size_m,
    )
    return _with_cell(banded, _cell_index_in_band(F.col("longitude")))


def _explode_nearby_cells(
    events: DataFrame, cell_size_m: float, radius_m: float
) -> DataFrame:
    """Replicate each event to every `cell` that may contain a point within `radius_m` of it."""
    cell_deg = _metres_to_degrees(cell_size_m)
    radius_deg = _metres_to_degrees(radius_m) * (1 + _TOLERANCE)
    lat, lon = F.col("latitude"), F.col("longitude")
    sine = math.sin(math.radians(radius_deg)) / F.cos(F.radians(lat))
    # A search radius that contains a pole covers every longitude.
    events = events.withColumn(
        "_sweep", F.when(sine < 1, F.degrees(F.asin(sine))).otherwise(180)
    )
    bands = F.sequence(
        F.floor((lat - radius_deg) / cell_deg), F.floor((lat + radius_deg) / cell_deg)
    )
    west = _cell_index_in_band(lon - F.col("_sweep"))
    east = F.least(
        _cell_index_in_band(lon + F.col("_sweep")), west + F.col("_cells") - 1
    )
    banded = _with_band(events, F.explode(bands), cell_size_m)
    return _with_cell(banded, F.explode(F.sequence(west, east)))


def _with_band(events: DataFrame, band: Column, cell_size_m: float) -> DataFrame:
    """Add `_band` and its cell count `_cells`, based on the band edge closest to the equator."""
    cell_deg = _metres_to_degrees(cell_size_m)
    inner_edge = F.least(F.abs("_band"), F.abs(F.col("_band") + 1)) * cell_deg
    num_cells = F.greatest(
        F.ceil(F.cos(F.radians(inner_edge)) * 360 / cell_deg), F.lit(1)
    )
    return events.withColumn("_band", band).withColumn("_cells", num_cells)


def _cell_index_in_band(longitude: Column) -> Column:
    return F.floor((longitude + 180) / 360 * F.col("_cells"))


def _with_cell(banded: DataFrame, cell_index: Column) -> DataFrame:
    cell_id = F.col("_band") * 2**32 + F.pmod("_place", "_cells")
    return banded.withColumn("_place", cell_index).withColumn("cell", cell_id)

"""Clustering of incident locations into compact zones whose centroids are candidate crew bases."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import has_position

NUM_ZONES = 8
# Centroids have converged once an update would reduce the cost by no more than this fraction.
CONVERGENCE_TOLERANCE = 0.005

Centroid = tuple[float, float]


def response_zones(current: DataFrame, num_zones: int = NUM_ZONES) -> DataFrame:
    """Assign each incident with coordinates a zone and centroid, using k-means on degrees."""
    points = current.where(has_position()).select(
        "incident_id", "latitude", "longitude"
    )
    centroids = [(0.0, 0.0)]
    if not points.isEmpty():
        vectors = points.select(
            array_to_vector(F.array("latitude", "longitude")).alias("features")
        )
        # These iterations only provide initial centroids for `_refine_centroids`.
        # The block solver fails when there are fewer distinct points than clusters.
        model = KMeans(k=num_zones, maxIter=12, seed=0, solver="row").fit(vectors)
        centroids = _refine_centroids(
            points, [tuple(map(float, c)) for c in model.clusterCenters()], num_zones
        )
    return points.select(
        "incident_id", F.inline(F.array(_find_nearest_centroid(centroids)))
    ).drop("cost")


def _find_nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return a struct of the nearest centroid, its zone and its squared distance (`cost`)."""
    candidates = (
        F.struct(
            ((F.col("latitude") - lat) ** 2 + (F.col("longitude") - lon) ** 2).alias(
                "cost"
            ),
            F.lit(zone).alias("zone"),
            F.lit(lat).alias("centre_latitude"),
            F.lit(lon).alias("centre_longitude"),
        )
        for zone, (lat, lon) in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))


def _refine_centroids(
    points: DataFrame, centroids: list[Centroid], num_zones: int
) -> list[Centroid]:
    """Run further k-means iterations until no cluster is empty and the centroids converge.

    Spark ML guarantees neither. Usually both already hold, and one pass confirms it. Each
    iteration lowers the cost, so centroids repeat only when rounding error alone moves them.
    """
    visited = set()
    while frozenset(centroids) not in visited:
        visited.add(frozenset(centroids))
        zone_stats = (
            points.select(
                "latitude",
                "longitude",
                F.inline(F.array(_find_nearest_centroid(centroids))),
            )
            .groupBy("centre_latitude", "centre_longitude")
            .agg(
                F.count("*").alias("size"),
                F.sum("cost").alias("cost"),
                F.avg(F.col("latitude") - F.col("centre_latitude")).alias("north"),
                F.avg(F.col("longitude") - F.col("centre_longitude")).alias("east"),
                F.max_by("latitude", "cost").alias("far_latitude"),
                F.max_by("longitude", "cost").alias("far_longitude"),
            )
            .collect()
        )
        zones_by_cost = sorted(
            (z for z in zone_stats if z.cost > 0), key=lambda z: -z.cost
        )
        new_seeds = [
            (z.far_latitude, z.far_longitude)
            for z in zones_by_cost[: num_zones - len(zone_stats)]
        ]
        cost_reduction = sum(z.size * (z.north**2 + z.east**2) for z in zone_stats)
        if not new_seeds and cost_reduction <= CONVERGENCE_TOLERANCE * sum(
            z.cost for z in zone_stats
        ):
            break
        centroids = [
            (z.centre_latitude + z.north, z.centre_longitude + z.east)
            for z in zone_stats
        ]
        centroids += new_seeds
    return centroids

"""Cluster tables into quality tiers with k-means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lakegauge.functions.cells import sum_columns, finite_or_null
from lakegauge.schemas import SCORE_COLUMNS, TABLE_KEY
from lakegauge.sources.scratch import materialize

N_TIERS = 4
SCORE_CEILING = 2.0

Point = Sequence[float]


def assign_asset_tiers(
    scores: DataFrame, max_iterations: int = 50, tolerance: float = 1e-3
) -> DataFrame:
    """Return each table's ``tier`` and ``distance`` to the tier centroid, given one day's scores.

    Tier 1 is the largest cluster. Centroids are initialised from the four quadrants around mean
    uniqueness and timeliness. The cost (sum of squared distances) never increases, and iteration
    stops once its relative improvement is within ``tolerance``. MLlib's k-means does not accept
    initial centroids, and its random initialisation may give a worse result than the quadrants.
    """
    clipped_scores = [
        F.least(
            F.greatest(finite_or_null(F.col(name)), F.lit(0.0)), F.lit(SCORE_CEILING)
        ).alias(name)
        for name in SCORE_COLUMNS
    ]
    points = materialize(scores.select(*TABLE_KEY, *clipped_scores).distinct())
    centroids = _initialise_centroids(points)
    cost = None
    for _ in range(max_iterations):
        assignments = _assign_clusters(points, centroids)
        clusters = _summarise_clusters(assignments)
        centroids = _update_centroids(clusters)
        previous_cost = cost
        cost = sum(cluster.cost for cluster in clusters)
        converged = (
            previous_cost is not None and previous_cost - cost <= tolerance * cost
        )
        if not clusters or (converged and len(centroids) == len(clusters)):
            break
    return _label_tiers(assignments, clusters)


def _centroid() -> Column:
    return F.array(*map(F.avg, SCORE_COLUMNS))


def _squared_distance(centre: Column) -> Column:
    deltas = [F.col(name) - centre[axis] for axis, name in enumerate(SCORE_COLUMNS)]
    return sum_columns([delta * delta for delta in deltas])


def _points_literal(points: Sequence[Point]) -> Column:
    return F.lit([list(point) for point in points]).cast("array<array<double>>")


def _initialise_centroids(points: DataFrame) -> list[Point]:
    above_mean = [
        F.col(name) > points.agg(F.avg(name)).scalar()
        for name in ("uniq_score", "time_score")
    ]
    quadrants = points.withColumn("quadrant", F.array(*above_mean)).groupBy("quadrant")
    return [centroid for _, centroid in sorted(quadrants.agg(_centroid()).collect())]


def _assign_clusters(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Add the nearest centroid's position as ``group`` and the squared distance as ``cost``."""
    with_costs = points.withColumn(
        "costs", F.transform(_points_literal(centroids), _squared_distance)
    )
    nearest = F.array_position("costs", F.array_min("costs"))
    return with_costs.withColumns({"group": nearest, "cost": F.array_min("costs")})


def _summarise_clusters(assignments: DataFrame) -> list[Row]:
    """Collect one summary row per non-empty cluster, largest first."""
    has_variance = F.array(*(F.min(name) < F.max(name) for name in SCORE_COLUMNS))
    clusters = assignments.groupBy("group").agg(
        F.count("*").alias("size"),
        F.sum("cost").alias("cost"),
        _centroid().alias("mean"),
        F.array(*(F.max_by(name, "cost") for name in SCORE_COLUMNS)).alias("farthest"),
        F.array_max(has_variance).alias("varied"),
    )
    return sorted(
        clusters.collect(), key=lambda cluster: (-cluster.size, cluster.group)
    )


def _update_centroids(clusters: Sequence[Row]) -> list[Point]:
    """Return cluster means, reseeding empty clusters from the farthest points of high-cost ones."""
    by_cost_desc = sorted(clusters, key=lambda cluster: -cluster.cost)
    seeds = [cluster.farthest for cluster in by_cost_desc if cluster.varied]
    return ([cluster.mean for cluster in clusters] + seeds)[:N_TIERS]


def _label_tiers(assignments: DataFrame, clusters: Sequence[Row]) -> DataFrame:
    ids_by_size = F.lit([cluster.group for cluster in clusters]).cast("array<bigint>")
    tier = F.array_position(ids_by_size, F.col("group")).cast("int")
    centroid = F.element_at(
        _points_literal([cluster.mean for cluster in clusters]), tier
    )
    distance = F.sqrt(_squared_distance(centroid))
    return assignments.select(
        *TABLE_KEY, tier.alias("tier"), distance.alias("distance")
    )

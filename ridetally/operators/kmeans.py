"""K-means whose result depends only on the points.

MLlib's seeding changes with the way the rows are partitioned, so the same table can be grouped
differently on another cluster. Here random draws are hashes of the points and sums are exact.
Several starts are refined side by side in the same passes, and only their centres are collected.
"""

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    from_json,
    get,
    least,
    lit,
    log,
    min_by,
    posexplode,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from ridetally.operators.columns import compute_once

Centroids = list[list[float]]

_EXACT_DECIMAL_TYPE = "decimal(38,12)"
# Squared distances count in a cost only up to this, so that their exact sum cannot overflow.
_MAX_COST = 1e12
# A squared distance that shrinks by less than this has changed by rounding alone.
_ROUNDING_ERROR = 1e-18


def kmeans(
    points: DataFrame, k: int, starts: int = 8, tolerance: float = 0.002
) -> DataFrame:
    """Add the `cluster` of each row's `point`, an array of doubles, and its `distance`.

    That is the distance to the mean of the cluster. At most a `tolerance` share of the points
    lies nearer to another mean. All `k` clusters are used if there are as many distinct points.
    `points` is read many times, so it should be checkpointed.
    """
    seeds = _init_centroids(points, k, starts)
    centres, means = (
        _run_lloyd_iterations(points, seeds, tolerance) if seeds[0] else ([], [])
    )
    assigned = compute_once(
        points,
        cluster=_nearest_cluster(_squared_distances(_centroids_literal([centres])[0])),
    )
    own_gap = get(_squared_distances(_centroids_literal([means])[0]), "cluster")
    return assigned.withColumn("distance", sqrt(own_gap))


def _init_centroids(points: DataFrame, k: int, starts: int) -> list[Centroids]:
    """K-means++: each further centre is drawn with odds in proportion to its squared distance."""
    candidates: list[Centroids] = [[] for _ in range(starts)]
    for draw in range(k):
        gap = coalesce(array_min(_squared_distances(col("centres"))), lit(1.0))
        # The shortest exponential waiting time wins in proportion to its rate, here the gap.
        ticket = shiftrightunsigned(xxhash64(lit(draw), "start", "point"), 12)
        waiting_time = try_divide(-log((ticket + 0.5) / 2**52), gap)
        drawn = (
            _explode_starts(points, candidates)
            .groupBy("start")
            .agg(min_by("point", waiting_time))
        )
        for start, point in drawn.collect():
            candidates[start] += [point] if point else []
    return candidates


def _run_lloyd_iterations(
    points: DataFrame, candidates: list[Centroids], tolerance: float
) -> tuple[Centroids, Centroids]:
    """Lloyd's steps until the best start settles: its last centres, and their clusters' means."""
    k = len(candidates[0])
    clusters = _assign_clusters(points, candidates, candidates)
    while True:
        means = [_update_centroids(of_start, k) for of_start in clusters]
        regrouped = _assign_clusters(points, means, candidates)
        costs = [sum(cluster.cost for cluster in of_start) for of_start in regrouped]
        best = costs.index(min(costs))
        moved = sum(cluster.moved for cluster in regrouped[best])
        size = sum(cluster.size for cluster in regrouped[best])
        if len(clusters[best]) == k and moved <= tolerance * size:
            return candidates[best], means[best]
        candidates, clusters = means, regrouped


def _assign_clusters(
    points: DataFrame, candidates: list[Centroids], earlier: list[Centroids]
) -> list[list[Row]]:
    """Each start's clusters: size, sum, cost, outermost point, and how many points moved in."""
    gap = array_min("gaps")
    earlier_gaps = _squared_distances(_centroids_literal(earlier)[col("start")])
    has_moved = get("gaps", _nearest_cluster(earlier_gaps)) - gap > _ROUNDING_ERROR
    dimensions = range(len(candidates[0][0]))
    summed = array(
        *[F.sum(get("point", axis).cast(_EXACT_DECIMAL_TYPE)) for axis in dimensions]
    )
    clusters = (
        compute_once(
            _explode_starts(points, candidates), gaps=_squared_distances(col("centres"))
        )
        .groupBy("start", _nearest_cluster(col("gaps")).alias("cluster"))
        .agg(
            count("*").alias("size"),
            summed.alias("sums"),
            F.sum(least(gap, lit(_MAX_COST)).cast(_EXACT_DECIMAL_TYPE)).alias("cost"),
            F.max(struct(gap.alias("gap"), "point")).alias("outermost"),
            count_if(has_moved).alias("moved"),
        )
    )
    found = clusters.collect()
    return [[c for c in found if c.start == start] for start in range(len(candidates))]


def _update_centroids(clusters: list[Row], k: int) -> Centroids:
    """The clusters' means. An emptied cluster starts again at the worst served point."""
    means = {c.cluster: [float(total) / c.size for total in c.sums] for c in clusters}
    worst_served = max(c.outermost for c in clusters).point
    return [means.get(cluster, worst_served) for cluster in range(k)]


def _explode_starts(points: DataFrame, candidates: list[Centroids]) -> DataFrame:
    return points.select(
        "point", posexplode(_centroids_literal(candidates)).alias("start", "centres")
    )


def _centroids_literal(candidates: list[Centroids]) -> Column:
    # As JSON, all centres reach the JVM in one call rather than one per number.
    return from_json(lit(json.dumps(candidates)), "array<array<array<double>>>")


def _squared_distances(centres: Column) -> Column:
    """The squared distance from the row's point to each centre."""

    def gap(centre: Column) -> Column:
        squares = zip_with("point", centre, lambda a, b: F.pow(a - b, 2))
        return aggregate(squares, lit(0.0), lambda total, square: total + square)

    return transform(centres, gap)


def _nearest_cluster(gaps: Column) -> Column:
    return array_position(gaps, array_min(gaps)).cast("int") - 1

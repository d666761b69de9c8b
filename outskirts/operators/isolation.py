"""Point isolation measures that do not need a fixed search radius.

A point's k-distance (the ``reach`` column) is the distance to its ``max_neighbors``-th nearest neighbor,
excluding itself. The point is an outlier if and only if the radius is below its k-distance.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outskirts.functions.geometry import XY_AXES
from outskirts.operators.box_tree import BoxTree
from outskirts.operators.neighbors import aggregate_by_position
from outskirts.operators.ordering import RankSelector
from outskirts.operators.outliers import (
    split_outliers_and_inliers,
    find_outlier_candidates,
    with_neighbor_counts,
)
from outskirts.operators.sampling import uniform_sample
from outskirts.params import parse_positive_int
from outskirts.workspace import materialize, materialize_with_count

# Pilot sample size for estimating the pruning threshold. The sample affects performance, not correctness.
PILOT_POINTS = 1_000

# Prune again while the candidate count exceeds this multiple of both the pilot size and the requested count.
SURPLUS = 8


def _with_k_distance(tree: BoxTree, points: DataFrame, max_neighbors: int) -> DataFrame:
    kth_neighbors = tree.kth_nearest(
        points.select("point_id", *XY_AXES), max_neighbors + 1
    )
    return kth_neighbors.selectExpr("point_id", *XY_AXES, "distance AS reach")


def find_largest_k_distances(
    points: DataFrame, n_points: int, max_neighbors: int, min_rows: int
) -> DataFrame:
    """Return ``point_id, x, y, reach`` for all points that meet a k-distance cutoff keeping at least ``min_rows``.

    Computes k-distances only for the candidates left after pruning. Requires more than ``max_neighbors`` points.
    """
    candidates = points = points.select("point_id", *XY_AXES)
    tree = BoxTree(aggregate_by_position(points), "point_id")
    n_candidates = n_points
    while True:
        candidates, n_remaining = _prune_candidates(
            tree, points, candidates, n_candidates, max_neighbors, min_rows
        )
        if (
            n_remaining <= SURPLUS * max(min_rows, PILOT_POINTS)
            or 2 * n_remaining > n_candidates
        ):
            break
        n_candidates = n_remaining
    k_distances = materialize(_with_k_distance(tree, candidates, max_neighbors))
    if n_remaining >= min_rows:
        return k_distances
    return k_distances.unionByName(
        points.join(k_distances, "point_id", "left_anti").withColumn(
            "reach", F.lit(0.0)
        )
    )


def _prune_candidates(
    tree: BoxTree,
    points: DataFrame,
    candidates: DataFrame,
    n_candidates: int,
    max_neighbors: int,
    min_rows: int,
) -> tuple[DataFrame, int]:
    """Return the candidates at or above a k-distance threshold, and their count.

    Keeps at least ``min_rows`` candidates, or all with a positive k-distance if there are fewer. The
    threshold is estimated from a pilot sample and lowered if too few remain. Candidates that meet it
    are the outliers at a radius just below it, which are cheap to find.
    """
    pilot = _with_k_distance(
        tree,
        uniform_sample(candidates, PILOT_POINTS, n_candidates, key="point_id"),
        max_neighbors,
    )
    thresholds = sorted(
        (row.reach for row in pilot.filter("reach > 0").collect()), reverse=True
    )
    expected_rank = min(PILOT_POINTS, n_candidates) * min_rows / n_candidates
    rank = math.ceil(expected_rank + 3 * math.sqrt(expected_rank) + 1)
    while True:
        radius = math.nextafter(thresholds[rank], 0) if rank < len(thresholds) else 0.0
        counts = with_neighbor_counts(
            materialize(find_outlier_candidates(candidates, radius, max_neighbors)),
            points,
            radius,
        )
        remaining, n_remaining = materialize_with_count(
            counts.filter(F.col("n_neighbors") <= max_neighbors).drop("n_neighbors")
        )
        if n_remaining >= min_rows or radius == 0:
            return remaining, n_remaining
        rank *= 4


def find_most_isolated(points: DataFrame, max_neighbors: int, limit: int) -> DataFrame:
    """Return ``place, point_id, x, y, reach`` for the top ``limit`` points by k-distance; ties go to the lowest id."""
    n_points = points.count()
    if n_points > parse_positive_int("max_neighbors", max_neighbors):
        k_distances = find_largest_k_distances(
            points,
            n_points,
            max_neighbors,
            min(parse_positive_int("limit", limit), n_points),
        )
    else:
        k_distances = points.withColumn("reach", F.lit(0.0)).limit(0)
    sort_keys = [F.desc("reach"), "point_id"]
    top = k_distances.orderBy(*sort_keys).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("place"),
        "point_id",
        *XY_AXES,
        "reach",
    )


def find_radius_for_outlier_percent(
    points: DataFrame, max_neighbors: int, percent: float
) -> DataFrame:
    """Find the smallest positive integer radius that yields at most ``percent`` % outliers.

    Returns one row of ``n_points, radius, n_outliers``. The radius is an order statistic of the
    k-distances, so no search over radii is needed. If there are too few points for any to be an
    inlier, ``radius`` and ``n_outliers`` are null.
    """
    if not 0 <= percent < 100:
        raise ValueError(f"percent must be at least 0 and below 100, got {percent!r}")
    n_points = points.count()
    if n_points <= parse_positive_int("max_neighbors", max_neighbors):
        return points.selectExpr(
            "count(*) AS n_points",
            "bigint(NULL) AS radius",
            "bigint(NULL) AS n_outliers",
        )
    max_outliers = int(n_points * percent // 100)
    k_distances = find_largest_k_distances(
        points, n_points, max_neighbors, max_outliers + 1
    )
    selector = RankSelector(k_distances.select(F.ceil("reach").alias("whole")), "whole")
    rank = selector.n_rows - max_outliers
    radius = max(1, selector.values_at([rank])[rank])
    return k_distances.selectExpr(
        f"{n_points}L AS n_points",
        f"{radius}L AS radius",
        f"count_if(reach > {radius}) AS n_outliers",
    )


def find_nearest_inliers(
    points: DataFrame, radius: float, max_neighbors: int
) -> DataFrame:
    """Return each outlier with the ``inlier_id`` and ``distance`` of its nearest inlier, or nulls if there is none."""
    outliers, inliers = split_outliers_and_inliers(points, radius, max_neighbors)
    nearest = BoxTree(materialize(inliers), "point_id").kth_nearest(
        outliers.select("point_id", *XY_AXES)
    )
    return outliers.join(
        nearest.selectExpr("point_id", "nearest_id AS inlier_id", "distance"),
        "point_id",
        "left",
    )

"""k-center with outliers: choose k centers and exclude z points to minimize the covering radius of the rest.

The greedy disc cover of Charikar et al. (2001) picks the disc with the most uncovered points, k times. It is run
for many radii in parallel, converging on the smallest that leaves at most z points uncovered. For each radius,
points are snapped to a grid and a join computes the weight of every disc. Each pick affects only nearby discs, so
the greedy steps need only about the top thousand discs by weight per center, regardless of z.
"""

import math
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.functions.arrays import to_coordinate_array, lengths
from outskirts.functions.geometry import XY_AXES, cell_index
from outskirts.functions.literals import explode_values
from outskirts.operators.assignment import assign_to_centers, compute_cluster_extents
from outskirts.operators.neighbors import SearchGrid
from outskirts.operators.ordering import with_row_index
from outskirts.operators.skew import top_n_per_group, spread
from outskirts.params import parse_positive_int
from outskirts.workspace import materialize, materialize_with_metrics

# A selected disc covers points up to this many radii away. 3 provides the approximation guarantee;
# the smaller multipliers usually find better centers.
RADIUS_MULTIPLIERS = (3.0, 1.5, 1.0)
CELLS_PER_RADIUS = 4

# Radii are powers of 2 with exponents in this range. The search stops once its bounds are within PRECISION.
RADIUS_EXPONENTS = range(-48, 34)
EXPONENTS_PER_STEP = 8
PRECISION = 0.1

_TRIAL_KEYS = ["exponent", "stretch", "disc"]
_CENTERS_SCHEMA = "exponent double, stretch double, n_covered bigint, center_rank int, point_id bigint, x double, y double"


def select_centers_with_outliers(points: DataFrame, k: int, z: int) -> DataFrame:
    """Return ``center_rank, point_id, x, y`` for up to ``k`` centers that tightly cover all but ``z`` points."""
    k = parse_positive_int("k", k)
    z = parse_positive_int("z", z)
    low = _find_lower_bound_exponent(points, k, z)
    high = RADIUS_EXPONENTS[-1]
    weighted_points, metrics = materialize_with_metrics(
        _snap_to_grid(
            points.withColumn("weight", F.lit(1)), 2.0**low / (2 * CELLS_PER_RADIUS)
        ),
        n_points=F.sum("weight"),
    )
    is_feasible = F.col("n_covered") >= (metrics["n_points"] or 0) - z
    best_centers = weighted_points.withColumn("center_rank", F.lit(1)).limit(0)
    while metrics["n_points"] and high - low > PRECISION:
        exponents = np.linspace(low, high, EXPONENTS_PER_STEP + 1).tolist()
        trials, trial_metrics = materialize_with_metrics(
            _run_cover_trials(weighted_points, exponents[1:], k).where(is_feasible),
            best=F.min(F.struct("exponent", -F.col("n_covered"), "stretch")),
        )
        high, _, multiplier = trial_metrics["best"]
        low = exponents[exponents.index(high) - 1]
        best_centers = trials.where(
            (F.col("exponent") == high) & (F.col("stretch") == multiplier)
        )
    return best_centers.select("center_rank", "point_id", *XY_AXES)


def split_centers_and_outliers(
    points: DataFrame, centers: DataFrame, z: int
) -> DataFrame:
    """Return one row per center and per outlier: ``role, place, point_id, x, y, n_points, distance, radius``.

    The ``z`` points farthest from their centers are outliers, unless they coincide with a center. A center row
    has its inlier count and maximum inlier distance; an outlier row has its own distance. ``radius`` is the
    covering radius of all inliers and is the same on every row.
    """
    assigned = materialize(assign_to_centers(points, centers, "center_rank"))
    # Bucket distances by power of 2, and sort only the buckets needed to include the z largest.
    histogram = (
        assigned.where("distance > 0")
        .groupBy(F.floor(F.log2("distance")))
        .agg(F.min("distance"), F.count("*"))
    )
    threshold, n_above = math.inf, 0
    for _, min_distance, n_points in sorted(histogram.collect(), reverse=True):
        if n_above < z:
            threshold = min_distance
            n_above = n_above + n_points
    farthest, _ = with_row_index(
        assigned.where(F.col("distance") >= threshold),
        [F.desc("distance"), "point_id"],
        "n_worse",
    )
    outlier_rows = farthest.where(f"n_worse < {z}").selectExpr(
        "'outlier' AS role",
        "int(n_worse + 1) AS place",
        "point_id",
        *XY_AXES,
        "1L AS n_points",
        "distance",
    )
    inliers = assigned.where(F.col("distance") < threshold).unionByName(
        farthest.where(f"n_worse >= {z}").drop("n_worse")
    )
    extents, metrics = materialize_with_metrics(
        compute_cluster_extents(inliers, "center_rank"), radius=F.max("radius")
    )
    center_rows = centers.join(extents, "center_rank").selectExpr(
        "'center' AS role",
        "center_rank AS place",
        "point_id",
        *XY_AXES,
        "n_points",
        "radius AS distance",
    )
    return center_rows.unionByName(outlier_rows).withColumn(
        "radius", F.lit(metrics["radius"]).cast("double")
    )


def _find_lower_bound_exponent(points: DataFrame, k: int, z: int) -> int:
    """Return the exponent of a radius that is too small to be feasible.

    With cells two radii wide, k discs overlap at most 4k cells, and far more than that are occupied.
    """

    def has_few_cells(exponent: int) -> bool:
        cell = F.xxhash64(
            *(cell_index(axis, 2.0 ** (exponent + 1)) for axis in XY_AXES)
        )
        return points.agg(F.approx_count_distinct(cell)).first()[0] <= 1.3 * (4 * k + z)

    return RADIUS_EXPONENTS[
        max(bisect_left(RADIUS_EXPONENTS, True, key=has_few_cells) - 1, 0)
    ]


def _snap_to_grid(points: DataFrame, side: float | Column, *by: str) -> DataFrame:
    """Return one representative point per cell, with the cell's total ``weight``."""
    cells = points.groupBy(*by, *(cell_index(axis, side) for axis in XY_AXES))
    merged = cells.agg(
        F.min(F.struct("point_id", *XY_AXES)).alias("first"),
        F.sum("weight").alias("weight"),
    )
    return merged.select(*by, "first.*", "weight")


def _run_cover_trials(points: DataFrame, exponents: list[float], k: int) -> DataFrame:
    """Return the greedy centers and their coverage for each covering radius ``2 ** exponent`` and multiplier."""
    replicated = points.withColumn("exponent", explode_values(exponents)).withColumn(
        "stretch", explode_values(RADIUS_MULTIPLIERS)
    )
    replicated = replicated.withColumn("disc", F.expr("pow(2, exponent) / stretch"))
    snapped = materialize(
        _snap_to_grid(replicated, F.col("disc") / CELLS_PER_RADIUS, *_TRIAL_KEYS)
    )
    grid = SearchGrid(F.col("disc"))
    pairs = grid.pairs(snapped, snapped, _TRIAL_KEYS)
    discs = pairs.groupBy(*_TRIAL_KEYS, "point_id", *XY_AXES).agg(
        F.sum("other_weight").alias("gain")
    )
    n_affected = math.ceil(
        math.pi * (CELLS_PER_RADIUS * (max(RADIUS_MULTIPLIERS) + 1) + 2) ** 2
    )
    top_discs = top_n_per_group(
        discs, _TRIAL_KEYS, [F.desc("gain"), "point_id"], k * n_affected
    )
    members = (
        grid.pairs(top_discs, snapped, _TRIAL_KEYS)
        .groupBy(
            *_TRIAL_KEYS,
            *(
                F.col(f"other_{name}").alias(name)
                for name in ("point_id", *XY_AXES, "weight")
            ),
        )
        .agg(F.expr("max(if(point_id = other_point_id, gain, 0)) AS gain"))
    )
    return (
        spread(members, *_TRIAL_KEYS)
        .groupBy(*_TRIAL_KEYS)
        .applyInPandas(lambda trial: _greedy_cover(trial, k), _CENTERS_SCHEMA)
    )


def _greedy_cover(trial: pd.DataFrame, k: int) -> pd.DataFrame:
    trial = trial.sort_values("point_id")
    coords, (disc_radius, multiplier) = (
        to_coordinate_array(trial, XY_AXES),
        trial[["disc", "stretch"]].iloc[0],
    )
    gains = trial["gain"].to_numpy(copy=True)
    uncovered = trial["weight"].to_numpy(copy=True)
    selected = []
    while len(selected) < k and gains.max() > 0:
        selected.append(gains.argmax())
        distances = lengths(coords - coords[:, selected[-1], None])
        covered = np.flatnonzero(distances <= multiplier * disc_radius)
        affected = np.flatnonzero(distances <= (multiplier + 1.01) * disc_radius)
        gains[affected] -= (
            lengths(coords[:, affected, None] - coords[:, None, covered]) <= disc_radius
        ) @ uncovered[covered]
        uncovered[covered] = 0
    centers = trial.iloc[selected][["exponent", "stretch", "point_id", *XY_AXES]]
    return centers.assign(
        n_covered=trial["weight"].sum() - uncovered.sum(),
        center_rank=np.arange(len(selected)) + 1,
    )

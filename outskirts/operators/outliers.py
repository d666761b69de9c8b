"""Exact distance-based outlier detection in linear work.

A point's *neighbor count* is the number of points within ``radius`` of it, including itself. The point
is an *outlier* if that count is at most ``max_neighbors``. Coincident points count separately.

All points in a small enough cell are mutual neighbors, so only cells with at most ``max_neighbors``
points contain *candidates*. Candidates are therefore sparse, and counting their neighbors compares each
point with only a bounded number of them, regardless of data density.

``by`` names columns that split the points into independent groups, and ``radius`` may be a Column
derived from them. Points do not need an id, and their other columns are preserved.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outskirts.functions.geometry import (
    BOUNDARY_TOLERANCE,
    XY_AXES,
    cell_index,
    clique_cell_side,
)
from outskirts.operators import grid
from outskirts.operators.neighbors import SearchGrid, aggregate_by_position
from outskirts.operators.skew import top_n_per_group
from outskirts.params import parse_positive_int
from outskirts.workspace import materialize

# Row number of a candidate within its cell, which keeps exact duplicate rows distinct.
DUPLICATE_INDEX_COL = "_copy_number"

# Candidates lie in sparse regions, so wide search cells are cheap and halve their replication.
SEARCH_CELL_RADII = 4.0


def _clique_cell_keys(radius: float | Column) -> dict[str, Column]:
    """Return key columns that match only for points within ``radius`` of each other.

    If the radius is too small for a grid, only coincident points match: hashing a single double is collision-free.
    """
    side = F.lit(clique_cell_side(radius))
    return {
        f"_clique_{axis}": F.when(
            side >= BOUNDARY_TOLERANCE, cell_index(axis, side)
        ).otherwise(F.xxhash64(axis))
        for axis in XY_AXES
    }


def find_outlier_candidates(
    points: DataFrame,
    radius: float | Column,
    max_neighbors: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return a superset of the outliers, with ``DUPLICATE_INDEX_COL`` added."""
    max_neighbors = parse_positive_int("max_neighbors", max_neighbors)
    if not isinstance(radius, Column) and not radius >= 0:
        raise ValueError(f"radius must not be negative, got {radius!r}")
    cell_keys = _clique_cell_keys(radius)
    keys = [*by, *cell_keys]
    top_rows = top_n_per_group(
        points.withColumns(cell_keys),
        keys,
        points.columns,
        max_neighbors + 1,
        DUPLICATE_INDEX_COL,
    )
    with_cell_size = top_rows.withColumn(
        "_cell_size", F.count("*").over(Window.partitionBy(*keys))
    )
    return with_cell_size.filter(F.col("_cell_size") <= max_neighbors).drop(
        "_cell_size", *cell_keys
    )


def with_neighbor_counts(
    probes: DataFrame, points: DataFrame, radius: float | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``n_neighbors`` to ``probes``, which must be distinct, spatially sparse rows from ``points``."""
    pairs = SearchGrid(radius, SEARCH_CELL_RADII).pairs(probes, points, by)
    return (
        pairs.groupBy(*probes.columns)
        .agg(F.count("*").alias("n_neighbors"))
        .drop(DUPLICATE_INDEX_COL)
    )


def exact_outliers(
    points: DataFrame,
    radius: float | Column,
    max_neighbors: int,
    by: Sequence[str] = (),
    *,
    expect_few: bool = False,
) -> DataFrame:
    """Return the rows of ``points`` that are outliers, with their neighbor count as ``n_neighbors``.

    ``points`` is read three times; materialize it first if it is expensive to compute. With
    ``expect_few`` the candidates are materialized first, so that Spark can broadcast them if they
    are small enough and avoid shuffling the points.
    """
    probes = find_outlier_candidates(points, radius, max_neighbors, by)
    counted = with_neighbor_counts(
        materialize(probes) if expect_few else probes, points, radius, by
    )
    return counted.filter(F.col("n_neighbors") <= max_neighbors)


def find_recent_outliers(
    points: DataFrame,
    radius: float,
    max_neighbors: int,
    time_col: str,
    lookback_micros: int,
) -> DataFrame:
    """Return the points with at most ``max_neighbors`` neighbors (``n_recent``) in their lookback window.

    Time is divided into buckets as long as the lookback. Within a cell and bucket, each point has all earlier
    points as neighbors, so only the first few are candidates. Their neighbors are in the same or previous bucket.
    """
    micros = f"unix_micros({time_col})"
    bucketed = points.withColumn(
        "_span", F.expr(f"{micros} - pmod({micros}, {lookback_micros})")
    )
    cell_keys = _clique_cell_keys(radius)
    order_by = [time_col, *points.columns]
    candidates = top_n_per_group(
        bucketed.withColumns(cell_keys),
        ["_span", *cell_keys],
        order_by,
        max_neighbors,
        DUPLICATE_INDEX_COL,
    )
    probes = candidates.drop(*cell_keys).withColumn(
        "_span", F.expr(f"explode(array(_span, _span - {lookback_micros}))")
    )
    return (
        SearchGrid(radius, SEARCH_CELL_RADII)
        .pairs(probes, bucketed, by=["_span"])
        .filter(
            f"{micros} - unix_micros(other_{time_col}) BETWEEN 0 AND {lookback_micros}"
        )
        .groupBy(*points.columns, DUPLICATE_INDEX_COL)
        .agg(F.count("*").alias("n_recent"))
        .filter(F.col("n_recent") <= max_neighbors)
        .drop(DUPLICATE_INDEX_COL)
    )


def split_outliers_and_inliers(
    points: DataFrame, radius: float, max_neighbors: int
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized outliers and the inliers aggregated by position."""
    outliers = materialize(
        exact_outliers(points.select("point_id", *XY_AXES), radius, max_neighbors)
    )
    return outliers, aggregate_by_position(points).join(
        outliers, list(XY_AXES), "left_anti"
    )


def get_top_outliers(
    outliers: DataFrame, limit: int, tie_break: Sequence[str] = XY_AXES
) -> DataFrame:
    """Return the ``limit`` outliers with the lowest neighbor counts, in ascending order."""
    return outliers.orderBy("n_neighbors", *tie_break).limit(
        parse_positive_int("limit", limit)
    )


def resolve_uncertain(
    points: DataFrame, radius: float, max_neighbors: int
) -> DataFrame:
    """Return ``point_id, n3, n7, n_neighbors, is_outlier`` for points that the grid bounds cannot classify."""
    uncertain = grid.label_points(points, radius, max_neighbors).filter(
        "status = 'uncertain'"
    )
    counted = with_neighbor_counts(
        uncertain.select("point_id", *XY_AXES, "n3", "n7"), points, radius
    )
    return counted.drop(*XY_AXES).withColumn(
        "is_outlier", F.col("n_neighbors") <= max_neighbors
    )

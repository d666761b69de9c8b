"""Bounds on distance-based outliers, computed from grid cell counts alone.

With a cell side of ``radius / (2 * sqrt(2))``, the 3x3 block around a cell is within ``radius`` of each
point in the cell, and the 7x7 block contains all of their neighbors. So ``n3 <= neighbor count <= n7``.

Point DataFrames have ``x`` and ``y`` columns. ``by`` lists the columns that split them into independent
groups, and ``radius`` may be a Column that is constant within each group.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.functions.geometry import cell_index, cell_key
from outskirts.functions.literals import explode_values
from outskirts.operators.skew import salted_join
from outskirts.operators.tiles import TILE, replicate_cells_to_tiles
from outskirts.params import parse_positive_decimal, parse_positive_int
from outskirts.workspace import materialize

# Number of cells that the 3x3 and 7x7 blocks extend beyond their center cell.
INNER_MARGIN = 1
OUTER_MARGIN = 3

# Joining neighboring cells on 16 x 16 tiles replicates each cell about twice instead of 49 times.
TILE_BITS = 4

RADII_PER_SCAN = 32


def cell_side(radius: float | Column) -> float | Column:
    """Return the side length of a grid cell whose diagonal is half the radius."""
    if not isinstance(radius, Column):
        radius = parse_positive_decimal("radius", radius)
    return radius / (2 * math.sqrt(2))


def with_cells(points: DataFrame, radius: float | Column) -> DataFrame:
    """Add each point's cell indices as ``i, j``."""
    side = cell_side(radius)
    return points.withColumns({"i": cell_index("x", side), "j": cell_index("y", side)})


def count_cells(
    points: DataFrame, radius: float | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count the points in each non-empty cell, returning ``i, j, size``."""
    return (
        with_cells(points, radius)
        .groupBy(*by, "i", "j")
        .agg(F.count("*").alias("size"))
    )


def with_block_sums(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the 3x3 and 7x7 blocks around each non-empty cell, returning ``i, j, size, n3, n7``.

    Each cell is joined with the cells in its tile and that tile's margin. The number of cells per tile
    is bounded regardless of point density, so the join cannot be skewed.
    """
    center_cells = cells.withColumn(
        "_tile", cell_key([f"(i >> {TILE_BITS})", f"(j >> {TILE_BITS})"])
    )
    tiled = replicate_cells_to_tiles(cells, TILE_BITS, OUTER_MARGIN).withColumn(
        "_tile", cell_key(TILE)
    )
    neighbor_cells = tiled.selectExpr(
        "_tile", *by, "i AS _near_i", "j AS _near_j", "size AS _near_size"
    )
    join_keys = ["_tile", *by]
    return (
        center_cells.join(neighbor_cells.hint("merge"), join_keys)
        .withColumn("_steps", F.expr("greatest(abs(i - _near_i), abs(j - _near_j))"))
        .filter(f"_steps <= {OUTER_MARGIN}")
        .groupBy(*join_keys, "i", "j", "size")
        .agg(
            F.expr(f"sum(if(_steps <= {INNER_MARGIN}, _near_size, 0)) AS n3"),
            F.sum("_near_size").alias("n7"),
        )
        .drop("_tile")
    )


def compute_neighborhood_counts(
    points: DataFrame, radius: float | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Bin the points into grid cells and return ``i, j, size, n3, n7`` for each non-empty cell."""
    return with_block_sums(count_cells(points, radius, by), by)


def with_status(cells: DataFrame, max_neighbors: int | Column) -> DataFrame:
    """Add a ``status`` that classifies each cell's points as ``inlier``, ``sure`` (outlier) or ``uncertain``."""
    if not isinstance(max_neighbors, Column):
        max_neighbors = parse_positive_int("max_neighbors", max_neighbors)
    status = F.when(F.col("n3") > max_neighbors, "inlier").when(
        F.col("n7") <= max_neighbors, "sure"
    )
    return cells.withColumn("status", status.otherwise("uncertain"))


def compute_outlier_bounds(
    cells: DataFrame, max_neighbors: int | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate cells with block sums into ``n_points, n_sure, n_uncertain`` per group."""
    return (
        with_status(cells, max_neighbors)
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(size), 0) AS n_points"),
            F.expr("coalesce(sum(size) FILTER (WHERE status = 'sure'), 0) AS n_sure"),
            F.expr(
                "coalesce(sum(size) FILTER (WHERE status = 'uncertain'), 0) AS n_uncertain"
            ),
        )
    )


def smallest_cells(cells: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` least populated cells in ascending order, breaking ties by ``i``, then ``j``."""
    return cells.orderBy("size", "i", "j").limit(parse_positive_int("limit", limit))


def label_points(points: DataFrame, radius: float, max_neighbors: int) -> DataFrame:
    """Add each point's cell indices and that cell's ``size, n3, n7`` and ``status``."""
    cells = with_status(compute_neighborhood_counts(points, radius), max_neighbors)
    return salted_join(with_cells(points, radius), cells, ["i", "j"])


def with_adjacent_cells(affected_cells: DataFrame) -> DataFrame:
    """Return the given cells and their adjacent cells, deduplicated and flagged with ``is_affected``.

    The input must consist of two cell index columns. Incremental jobs recompute the affected cells
    and need the adjacent cells only as input.
    """
    i, j = affected_cells.columns
    block_sql = ", ".join(
        f"struct({i} + {di} AS {i}, {j} + {dj} AS {j}, {di == dj == 0} AS is_affected)"
        for di in (-1, 0, 1)
        for dj in (-1, 0, 1)
    )
    expanded_cells = affected_cells.distinct().selectExpr(f"inline(array({block_sql}))")
    return expanded_cells.groupBy(i, j).agg(
        F.bool_or("is_affected").alias("is_affected")
    )


def compute_bounds_for_requests(points: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``n_sure, n_uncertain`` for each distinct ``radius, max_neighbors`` pair in ``requests``.

    Radii are batched to share a scan of the points. Each grid is reduced to histograms of ``n3`` and
    ``n7``, from which the bounds for any threshold can be derived.
    """
    requests = requests.select("radius", "max_neighbors").distinct()
    radii = (
        row.radius for row in requests.select("radius").distinct().toLocalIterator()
    )
    histograms = [
        _block_sum_histograms(points, batch) for batch in batched(radii, RADII_PER_SCAN)
    ]
    if not histograms:
        return requests.selectExpr("*", "0L AS n_sure", "0L AS n_uncertain")
    join_condition = F.expr("radius = _radius AND _block_sum <= max_neighbors")
    return (
        requests.join(reduce(DataFrame.unionByName, histograms), join_condition, "left")
        .groupBy("radius", "max_neighbors")
        .agg(
            F.expr("coalesce(sum(_by_n7), 0) AS n_sure"),
            F.expr("coalesce(sum(_by_n3 - _by_n7), 0) AS n_uncertain"),
        )
    )


def _block_sum_histograms(points: DataFrame, radii: Sequence[float]) -> DataFrame:
    """Build histograms of point counts by ``n3`` and by ``n7`` for each radius."""
    cells = compute_neighborhood_counts(
        points.withColumn("_radius", explode_values(radii)),
        F.col("_radius"),
        ["_radius"],
    )
    unpivoted = cells.selectExpr(
        "_radius",
        "stack(2, n3, size, 0L, n7, 0L, size) AS (_block_sum, _by_n3, _by_n7)",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("_by_n3", "_by_n7")]
    return materialize(unpivoted.groupBy("_radius", "_block_sum").agg(*sum_exprs))

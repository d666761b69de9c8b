"""Column expressions for distances, grid cells and bounding boxes over named coordinate columns.

Every distance is the square root of the squared components summed in axis order. Floating-point rounding
is monotonic, so the bounding-box bounds below hold exactly for the computed distances.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

XY_AXES = ("x", "y")

# Larger magnitudes are treated as corrupt. The limit also keeps cell indexes exact.
MAX_COORDINATE = 1e9

# Exceeds the largest shift of a cell boundary that division rounding can cause at MAX_COORDINATE.
BOUNDARY_TOLERANCE = 1e-6

# Cell indexes up to this magnitude can be offset to neighboring cells without overflowing a bigint.
MAX_CELL_INDEX = 2**62


def has_valid_coordinates(axes: Sequence[str] = XY_AXES) -> Column:
    """Check that every coordinate is non-null, not NaN and within range. The result is never null."""
    in_range = f"BETWEEN {-MAX_COORDINATE}d AND {MAX_COORDINATE}d"
    return F.expr(
        " AND ".join(f"{axis} IS NOT NULL AND {axis} {in_range}" for axis in axes)
    )


def _norm_sql(components: Iterable[str]) -> str:
    return (
        "sqrt("
        + " + ".join(f"({component}) * ({component})" for component in components)
        + ")"
    )


def _length(components: Iterable[str]) -> Column:
    return F.expr(_norm_sql(components))


def distance_sql(left: Sequence[str], right: Sequence[str]) -> str:
    """Return ``distance`` as a SQL string, for use inside a SQL lambda expression."""
    return _norm_sql(
        f"{left_col} - {right_col}"
        for left_col, right_col in zip(left, right, strict=True)
    )


def distance(left: Sequence[str], right: Sequence[str]) -> Column:
    """Return the Euclidean distance between two points."""
    return F.expr(distance_sql(left, right))


def bounding_box(axes: Sequence[str] = XY_AXES) -> list[Column]:
    """Return the ``min_<axis>`` and ``max_<axis>`` aggregates for each axis."""
    return [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in axes
        for agg in ("min", "max")
    ]


def min_distance_to_box(axes: Sequence[str] = XY_AXES) -> Column:
    """Return the minimum distance from a point to a bounding box."""
    return _length(
        f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0d)" for axis in axes
    )


def max_distance_to_box(axes: Sequence[str] = XY_AXES) -> Column:
    """Return the distance from a point to the farthest corner of a bounding box."""
    return _length(
        f"greatest({axis} - min_{axis}, max_{axis} - {axis})" for axis in axes
    )


def cell_index(axis: str, side: float | Column) -> Column:
    """Return the cell index of a coordinate on a grid anchored at the origin, rounding toward negative infinity.

    Beyond ``MAX_CELL_INDEX``, distinct doubles are hundreds of cells apart, so a cell has no neighbors along
    this axis. Its index is replaced with a 57-bit hash, scaled so that hashed indexes are never adjacent.
    """
    raw_index = F.col(axis) / side
    hashed_index = MAX_CELL_INDEX + 16 * F.shiftrightunsigned(F.xxhash64(raw_index), 7)
    # Keep the index non-nullable: otherwise Spark infers join filters that prevent shuffle reuse.
    return F.coalesce(
        F.when(F.abs(raw_index) < float(MAX_CELL_INDEX), F.floor(raw_index)),
        hashed_index,
    )


def explode_cells_within(
    axis: str, radius: float | Column, side: float | Column
) -> Column:
    """Explode to one row per cell index along ``axis`` that could contain a point within ``radius``."""
    padded_radius = radius * (1 + 1e-12) + 1e-150
    coord = F.col(axis)
    return F.explode(
        F.sequence(
            F.floor((coord - padded_radius) / side),
            F.floor((coord + padded_radius) / side),
        )
    )


def clique_cell_side(radius: float | Column) -> float | Column:
    """Return a cell side length such that all points in a cell are within ``radius`` of each other.

    For a radius near ``BOUNDARY_TOLERANCE``, no such grid exists and the result is not positive.
    """
    return radius * ((1 - 1e-12) / math.sqrt(2)) - BOUNDARY_TOLERANCE


def exact_clique_cell_side(radius: float) -> float:
    """Like ``clique_cell_side``, but always positive and greater than a third of the radius.

    Division by a power of two is exact, so a power-of-two side length needs no boundary tolerance.
    """
    return max(clique_cell_side(radius), math.ldexp(0.5, math.frexp(0.7 * radius)[1]))


def max_clique_cell_offset(radius: float) -> int:
    """Return the maximum cell offset between two points within ``radius`` on an ``exact_clique_cell_side`` grid."""
    return 2 if clique_cell_side(radius) > 0.65 * radius else 3


def explode_tiles_within(index_col: str, margin: int, tile_bits: int) -> Column:
    """Explode to one row per tile of ``2**tile_bits`` cells within ``margin`` cells of a cell index."""
    return F.expr(
        f"explode(sequence(({index_col} - {margin}) >> {tile_bits}, ({index_col} + {margin}) >> {tile_bits}))"
    )


def cell_key(index_cols: Sequence[str]) -> Column:
    """Pack the low bits of several cell indexes into one bigint, Spark's fastest sort and join key.

    Nearby cells have distinct keys, but very distant cells may collide.
    """
    bits = 63 // len(index_cols)
    return F.expr(
        " | ".join(
            f"(({col} & {2**bits - 1}) << {i * bits})"
            for i, col in enumerate(index_cols)
        )
    )

"""Selection of well-separated centers that cover all points within a given radius."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.functions.geometry import (
    XY_AXES,
    cell_index,
    max_clique_cell_offset,
    exact_clique_cell_side,
)
from outskirts.operators.neighbors import SearchGrid, aggregate_by_position
from outskirts.operators.skew import HotKeys, salted_join
from outskirts.params import parse_positive_decimal
from outskirts.workspace import materialize


def select_separated_centers(positions: DataFrame, radius: float) -> DataFrame:
    """Return ``point_id, x, y`` of centers more than ``radius`` apart, with every position within ``radius`` of one.

    A cell whose diagonal is the radius needs at most one center. Cells are assigned to sequential
    phases, in which each cell selects its lowest id not covered by an earlier center. This takes nine
    phases for any input (sixteen for a tiny radius), and each position is processed in only one of them.
    """
    side = exact_clique_cell_side(parse_positive_decimal("radius", radius))
    # Cells at this offset are more than a radius apart, so they can select centers in parallel.
    period = max_clique_cell_offset(radius) + 1
    grid = SearchGrid(radius)
    gridded = positions.select(
        "point_id",
        *XY_AXES,
        cell_index("x", side).alias("i"),
        cell_index("y", side).alias("j"),
    )
    cell_phase = F.expr(f"pmod(other_i, {period}) * {period} + pmod(other_j, {period})")
    candidates = materialize(
        grid.as_targets(gridded).withColumn("turn", cell_phase), partition_by=["turn"]
    )
    hot_cells = HotKeys(candidates, grid.keys)
    min_id_point = F.expr(
        "min(named_struct('point_id', other_point_id, 'x', other_x, 'y', other_y))"
    )

    centers = None
    for phase in range(period**2):
        uncovered = candidates.filter(f"turn = {phase}")
        if centers is not None:
            uncovered = hot_cells.join(
                uncovered, grid.as_probes(centers), "left_anti", grid.is_near
            )
        new_centers = (
            uncovered.groupBy("other_i", "other_j")
            .agg(min_id_point.alias("center"))
            .select("center.*")
        )
        centers = materialize(
            new_centers if centers is None else new_centers.union(centers)
        )
    return centers


def compute_radius_cover(points: DataFrame, radius: float) -> DataFrame:
    """Add ``center_id`` and ``distance`` for the nearest center from ``select_separated_centers``.

    Ties are broken by lowest id.
    """
    positions = materialize(aggregate_by_position(points))
    nearest = (
        SearchGrid(radius)
        .pairs(select_separated_centers(positions, radius), positions.select(*XY_AXES))
        .groupBy("other_x", "other_y")
        .agg(F.min(F.struct("distance", "point_id")).alias("best"))
        .selectExpr(
            "other_x AS x",
            "other_y AS y",
            "best.point_id AS center_id",
            "best.distance",
        )
    )
    return salted_join(points, nearest, XY_AXES)

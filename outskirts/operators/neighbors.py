"""Fixed-radius neighbor search, implemented as equi-joins on grid cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.functions.geometry import (
    BOUNDARY_TOLERANCE,
    XY_AXES,
    cell_index,
    cell_key,
    explode_cells_within,
    distance,
)
from outskirts.operators.skew import HotKeys
from outskirts.params import parse_positive_decimal
from outskirts.workspace import materialize


def aggregate_by_position(
    points: DataFrame, id_col: str = "point_id", axes: Sequence[str] = XY_AXES
) -> DataFrame:
    """Return one row per distinct position, with its lowest id and its point count as ``weight``.

    Partial aggregation collapses heavily duplicated positions before the shuffle.
    """
    return points.groupBy(*axes).agg(
        F.min(id_col).alias(id_col), F.count("*").alias("weight")
    )


class SearchGrid:
    """Joins *probes* to the *targets* within ``radius`` of them.

    Each target is assigned to one cell, and each probe is replicated to the cells its search radius overlaps.
    Cells are ``cell_radii`` radii wide: wider cells mean less replication but more distance computations. For
    high-dimensional data only the ``grid_axes`` are partitioned into cells; distances always use all ``axes``.

    Each pair has the probe's columns, the target's columns prefixed with ``other_``, and their ``distance``.
    """

    keys = ("_cell",)

    def __init__(
        self,
        radius: float | Column,
        cell_radii: float = 2.0,
        axes: Sequence[str] = XY_AXES,
        grid_axes: Sequence[str] | None = None,
    ):
        self._radius = radius
        self._side = F.greatest(F.lit(radius * cell_radii), F.lit(BOUNDARY_TOLERANCE))
        self._indexes = {f"_index_{axis}": axis for axis in grid_axes or axes}
        self.distance = distance(axes, [f"other_{axis}" for axis in axes])
        self.is_near = self.distance <= radius

    def locate(self, points: DataFrame) -> DataFrame:
        """Add the cell key of each point."""
        indexes = {
            name: cell_index(axis, self._side) for name, axis in self._indexes.items()
        }
        return self._keyed(points.withColumns(indexes))

    def as_targets(self, points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Build the target side of the join."""
        renamed = {name: f"other_{name}" for name in points.columns if name not in by}
        return self.locate(points).withColumnsRenamed(renamed)

    def as_probes(self, points: DataFrame) -> DataFrame:
        """Build the probe side of the join."""
        for name, axis in self._indexes.items():
            points = points.withColumn(
                name, explode_cells_within(axis, self._radius, self._side)
            )
        return self._keyed(points)

    def pairs(
        self,
        probes: DataFrame,
        targets: DataFrame,
        by: Sequence[str] = (),
        *,
        dense: bool = False,
    ) -> DataFrame:
        """Return the neighbor pairs that also match on ``by``. Cells with many targets are split across tasks.

        Set ``dense`` if the probes may also be dense, so that pairs far outnumber points.
        """
        targets = self.as_targets(targets, by)
        hot_cells = HotKeys(targets, [*self.keys, *by], heavy=dense)
        joined = hot_cells.join(targets, self.as_probes(probes), condition=self.is_near)
        return joined.drop(*self.keys).withColumn("distance", self.distance)

    def _keyed(self, indexed: DataFrame) -> DataFrame:
        return indexed.withColumn("_cell", cell_key(list(self._indexes))).drop(
            *self._indexes
        )


def radius_pairs(points: DataFrame, radius: float) -> DataFrame:
    """Return ``id_a, id_b, distance, n_pairs`` for all positions within ``radius`` of each other.

    A position is identified by its lowest ``point_id``, and ``n_pairs`` is the number of point pairs
    that a row represents. A position with multiple points is also paired with itself.
    """
    grid = SearchGrid(parse_positive_decimal("radius", radius))
    positions = materialize(aggregate_by_position(points))
    return (
        grid.pairs(positions, positions, dense=True)
        .filter(
            "point_id < other_point_id OR (point_id = other_point_id AND weight > 1)"
        )
        .selectExpr(
            "point_id AS id_a",
            "other_point_id AS id_b",
            "distance",
            "if(point_id = other_point_id, weight * (weight - 1) DIV 2, weight * other_weight) AS n_pairs",
        )
    )

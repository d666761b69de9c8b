"""Fixed-radius neighbor search for low-dimensional vectors.

A coarse grid limits probe replication, but as dimensionality grows, most vectors in a cell are far apart.
Dense cells are therefore recursively bisected along their widest axes, and a probe is replicated only to
subcells whose bounding boxes are within its radius. Each step is an aggregation and an equi-join.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.functions.geometry import (
    distance,
    max_distance_to_box,
    min_distance_to_box,
)
from outskirts.operators.neighbors import SearchGrid
from outskirts.operators.skew import HotKeys, LookupTable, lookup_join
from outskirts.params import parse_positive_decimal
from outskirts.workspace import materialize

# Cells six radii wide give a probe replication factor of 4/3 per grid axis.
CELL_RADII = 6.0
MAX_GRID_AXES = 8

# An axis is added to the grid only if the probability of two random vectors sharing a slab on it is below this.
MAX_SLAB_COLLISIONS = 0.25
SLAB_BUCKETS = 4_096

# A cell that exceeds both the target and probe limits is bisected along SPLIT_AXES axes at once.
MAX_CELL_TARGETS = 256
MAX_CELL_PROBES = 64
SPLIT_AXES = 4

_CELL = ["_cell"]


def fit_grid(vectors: DataFrame, radius: float, axes: Sequence[str]) -> SearchGrid:
    """Build a grid on the most selective axes, using only as many as the number of vectors requires."""
    radius = parse_positive_decimal("radius", radius)
    slab_exprs = ", ".join(
        f"pmod(floor({axis} / {radius * CELL_RADII!r}d), {SLAB_BUCKETS})"
        for axis in axes
    )
    axis_stats = (
        vectors.selectExpr(f"posexplode(array({slab_exprs})) AS (axis, slab)")
        .groupBy("axis", "slab")
        .agg(F.count("*").cast("double").alias("size"))
        .groupBy("axis")
        .agg(
            F.expr("sum(size * size) / pow(sum(size), 2) AS collisions"),
            F.sum("size").alias("n_vectors"),
        )
    )
    selected = []
    for row in sorted(axis_stats.collect(), key=lambda row: (row.collisions, row.axis))[
        :MAX_GRID_AXES
    ]:
        expected_cell_size = row.n_vectors * math.prod(
            stats.collisions for stats in selected
        )
        if selected and (
            expected_cell_size < 1 or row.collisions > MAX_SLAB_COLLISIONS
        ):
            break
        selected.append(row)
    return SearchGrid(
        radius, CELL_RADII, axes, [axes[row.axis] for row in selected] or axes[:1]
    )


class CellAssignments(NamedTuple):
    """Probes and targets keyed by ``_cell``, plus probes with the ``other_weight`` of boxes fully within the radius."""

    probes: DataFrame
    targets: DataFrame
    enclosed: list[DataFrame]

    def pairs(self, condition: Column | None = None) -> DataFrame:
        """Join the probes and targets that share a cell and satisfy ``condition``."""
        return HotKeys(self.targets, _CELL, heavy=True).join(
            self.targets, self.probes, condition=condition
        )


def radius_join(
    probes: DataFrame,
    targets: DataFrame,
    radius: float,
    axes: Sequence[str],
    by: Sequence[str] = (),
    condition: Column | None = None,
) -> DataFrame:
    """Join like ``SearchGrid.pairs``, skipping the distance computation for pairs that fail ``condition``."""
    grid = fit_grid(targets, radius, axes)
    pairs = assign_search_cells(grid, probes, targets, radius, axes, by).pairs(
        grid.is_near if condition is None else condition & grid.is_near
    )
    return pairs.drop(*_CELL).withColumn("distance", grid.distance)


def sum_neighbor_weights(
    probes: DataFrame,
    targets: DataFrame,
    radius: float,
    axes: Sequence[str],
    id_col: str,
    grid: SearchGrid | None = None,
) -> DataFrame:
    """Return the id of each probe with targets within ``radius``, and their total ``weight`` as ``n_neighbors``."""
    grid = grid or fit_grid(targets, radius, axes)
    cells = assign_search_cells(
        grid, probes, targets, radius, axes, count_whole_boxes=True
    )
    weight_dfs = [
        df.select(id_col, "other_weight")
        for df in (cells.pairs(grid.is_near), *cells.enclosed)
    ]
    return (
        reduce(DataFrame.union, weight_dfs)
        .groupBy(id_col)
        .agg(F.sum("other_weight").alias("n_neighbors"))
    )


def assign_search_cells(
    grid: SearchGrid,
    probes: DataFrame,
    targets: DataFrame,
    radius: float,
    axes: Sequence[str],
    by: Sequence[str] = (),
    *,
    count_whole_boxes: bool = False,
) -> CellAssignments:
    """Assign each target to one small cell, and each probe to every cell that may hold a target within ``radius``."""
    cell_key = F.xxhash64(*grid.keys, *by)
    targets = grid.as_targets(targets, by).withColumn("_cell", cell_key).drop(*by)
    probes = grid.as_probes(probes).withColumn("_cell", cell_key)
    bounds = [
        F.expr(f"{agg}(other_{axis}) AS {agg}_{axis}")
        for axis in axes
        for agg in ("min", "max")
    ]
    means = [F.avg(f"other_{axis}").alias(f"mean_{axis}") for axis in axes]
    diagonal = distance(
        [f"min_{axis}" for axis in axes], [f"max_{axis}" for axis in axes]
    )
    # Splitting a tiny bounding box prunes few pairs from a join, but counting benefits from any split.
    is_dense = (F.col("count") > MAX_CELL_TARGETS) & (
        diagonal > (0 if count_whole_boxes else radius / 4)
    )
    is_enclosed = F.lit(count_whole_boxes) & (max_distance_to_box(axes) <= radius)
    weight = F.sum("other_weight") if count_whole_boxes else F.count("*")

    leaf_probes, leaf_targets, enclosed = [], [], []
    while True:
        dense_target_cells = (
            targets.groupBy(_CELL)
            .agg(F.count("*").alias("count"), *bounds, *means)
            .filter(is_dense)
        )
        dense_probe_cells = (
            probes.groupBy(_CELL).count().filter(F.col("count") > MAX_CELL_PROBES)
        )
        cells_to_split = LookupTable(
            dense_target_cells.join(dense_probe_cells, _CELL, "left_semi")
        )
        if cells_to_split.is_empty:
            break
        leaf_probes.append(cells_to_split.join(probes, _CELL, "left_anti"))
        leaf_targets.append(cells_to_split.join(targets, _CELL, "left_anti"))
        split_targets = materialize(
            cells_to_split.join(targets, _CELL).select(
                *targets.columns, _part(axes).alias("_part")
            )
        )
        boxes = split_targets.groupBy("_cell", "_part").agg(
            weight.alias("other_weight"), *bounds
        )
        overlaps = lookup_join(probes, boxes, _CELL).filter(
            min_distance_to_box(axes) <= radius
        )
        enclosed_weight = F.when(is_enclosed, F.col("other_weight")).alias(
            "other_weight"
        )
        overlaps = materialize(
            overlaps.withColumn("_cell", F.col("_part")).select(
                *probes.columns, enclosed_weight
            )
        )
        enclosed.append(overlaps.filter("other_weight IS NOT NULL"))
        probes = overlaps.filter("other_weight IS NULL").drop("other_weight")
        targets = split_targets.withColumn("_cell", F.col("_part")).drop("_part")
    union = DataFrame.unionByName
    return CellAssignments(
        reduce(union, leaf_probes, probes),
        reduce(union, leaf_targets, targets),
        enclosed,
    )


def _part(axes: Sequence[str]) -> Column:
    """Return a target's subcell key, splitting its cell at the mean along the widest axes.

    The minimum and maximum of a split axis always fall in different subcells.
    """
    widths = F.sort_array(
        F.array(*(F.expr(f"max_{axis} - min_{axis}") for axis in axes)), asc=False
    )
    min_split_width = widths[min(SPLIT_AXES, len(axes)) - 1]
    upper_half_flags = [
        (F.expr(f"max_{axis} - min_{axis}") >= min_split_width)
        & F.expr(
            f"other_{axis} > min_{axis} AND other_{axis} >= least(mean_{axis}, max_{axis})"
        )
        for axis in axes
    ]
    return F.xxhash64("_cell", *upper_half_flags)

"""Exact and approximate fixed-radius neighbor counts for every point."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.functions.arrays import to_coordinate_array
from outskirts.functions.geometry import (
    BOUNDARY_TOLERANCE,
    XY_AXES,
    cell_index,
    explode_cells_within,
    exact_clique_cell_side,
)
from outskirts.functions.strips import StripIndex
from outskirts.operators import tiles
from outskirts.operators.box_tree import BoxTree
from outskirts.operators.neighbors import SearchGrid, aggregate_by_position
from outskirts.operators.skew import (
    salted_join,
    find_oversized_keys,
    lookup_join,
    salt_large_groups,
    spread,
)
from outskirts.operators.tiles import (
    PART,
    TILE,
    replicate_cells_to_tiles,
    add_tile_index,
    is_home_tile,
    replicate_points_to_tiles,
)
from outskirts.params import parse_positive_decimal, validate_fraction
from outskirts.workspace import materialize

# A grid cell (one radius wide) is considered dense if it has more distinct positions than this.
MAX_CELL_POSITIONS = 1_024

# Positions outside dense cells are counted in tiles this many radii wide, or in the sub-tiles of a dense
# tile. A sub-tile is 10 radii wide including its margin, which bounds its row count.
TILE_RADII = 64

# A materialized index is read in regions of 4 x 4 tiles.
REGION_WIDTH_BITS = 2

# Approximate maximum number of probes per replica of a tile, or of a much smaller BoxTree block.
PROBES_PER_TILE = 50_000
PROBES_PER_BLOCK = 20_000

# Approximate counts are computed in tiles of 256 x 256 cells.
TILE_BITS = 8


class NeighborCounter:
    """Counts exactly how many points of a fixed set lie within ``radius`` of any given point.

    Neighbor pairs are never enumerated. Points are aggregated by position, and sparse areas are counted per
    tile using prefix sums. Positions in dense cells are indexed in a ``BoxTree``: boxes fully within the radius
    contribute their total weight, and blocks that cross the search boundary are counted like tiles.

    Set ``stored`` to materialize the index for repeated ``count_around`` calls, so that each call reads only
    the regions it needs.
    """

    def __init__(self, points: DataFrame, radius: float, *, stored: bool = False):
        self._radius = parse_positive_decimal("radius", radius)
        self._tile_side = TILE_RADII * max(self._radius, BOUNDARY_TOLERANCE)
        positions = materialize(aggregate_by_position(points))
        self._crowds = None

        grid = SearchGrid(self._radius, cell_radii=1.0)
        gridded = grid.locate(positions)
        dense_cells = find_oversized_keys(gridded, grid.keys, MAX_CELL_POSITIONS)
        if not dense_cells.is_empty:
            positions = dense_cells.join(gridded, grid.keys, "left_anti")
            self._crowds = BoxTree(
                dense_cells.join(gridded, grid.keys, "left_semi"), "point_id"
            )
        tiled = replicate_points_to_tiles(
            positions.select(*XY_AXES, "weight"), self._tile_side, self._radius
        )
        subtile_side = self._tile_side / 2**tiles.PART_BITS
        self._own_part = [cell_index(axis, subtile_side) for axis in XY_AXES]
        self._dense = tiles.DenseTiles(tiled)
        self._region = tiles.region_id(TILE, REGION_WIDTH_BITS)
        tiled = self._dense.split(
            tiled,
            [
                explode_cells_within(axis, self._radius, subtile_side)
                for axis in XY_AXES
            ],
        )
        tiled = tiled.withColumn("region", self._region)
        self._tiled = materialize(tiled.orderBy("region", *TILE)) if stored else tiled

    def own_counts(self) -> DataFrame:
        """Return ``x, y, n_neighbors`` for each indexed position."""
        # Positions in sparse cells are already in their home tile, so they need no second shuffle as probes.
        is_home = is_home_tile(self._tile_side)
        for subtile_col, home_index in zip(PART, self._own_part, strict=True):
            is_home &= (F.col(subtile_col) == tiles.WHOLE) | (
                F.col(subtile_col) == home_index
            )
        tiled = self._tiled.drop("region").withColumn("is_probe", is_home)
        if self._crowds is None:
            return _count_in_groups(tiled, TILE + PART, self._radius)
        dense_positions = self._crowds.blocks.select(*XY_AXES)
        counts = self._count_visitors(
            self._locate(dense_positions), tiled, TILE + PART, PROBES_PER_TILE
        )
        return self._add_crowds(
            counts, dense_positions.union(tiled.where("is_probe").select(*XY_AXES))
        )

    def count_around(self, points: DataFrame) -> DataFrame:
        """Return ``x, y, n_neighbors`` for each distinct query position, shuffling only the tiles that contain one."""
        probes = materialize(self._locate(points.select(*XY_AXES).distinct()))
        region_rows = self._tiled.where(
            tiles.build_region_filter(probes, self._region)
        ).drop("region")
        tile_rows = lookup_join(
            region_rows, probes.select(*TILE).distinct(), TILE, "left_semi"
        )
        targets = tile_rows.withColumn("is_probe", F.lit(False))
        counts = self._count_visitors(probes, targets, TILE + PART, PROBES_PER_TILE)
        return (
            counts
            if self._crowds is None
            else self._add_crowds(counts, probes.select(*XY_AXES))
        )

    def _locate(self, probes: DataFrame) -> DataFrame:
        return self._dense.split(
            add_tile_index(probes, self._tile_side), self._own_part
        )

    def _add_crowds(self, counts: DataFrame, probes: DataFrame) -> DataFrame:
        contained, boundary_probes = self._crowds.cover(probes, self._radius)
        blocks = self._crowds.blocks.withColumn("is_probe", F.lit(False))
        block_counts = self._count_visitors(
            boundary_probes, blocks, ["block"], PROBES_PER_BLOCK
        )
        return (
            counts.union(contained)
            .union(block_counts)
            .groupBy(*XY_AXES)
            .agg(F.sum("n_neighbors").alias("n_neighbors"))
        )

    def _count_visitors(
        self, probes: DataFrame, targets: DataFrame, keys: list[str], max_probes: int
    ) -> DataFrame:
        """Count each probe's neighbors among ``targets`` with the same keys, replicating a group per ``max_probes`` probes."""
        probes, targets, shard_keys = salt_large_groups(
            probes, targets, keys, max_probes
        )
        if shard_keys != keys:
            targets = targets.withColumn(
                "is_probe", F.expr(f"is_probe AND {shard_keys[-1]} = 0")
            )
        probe_rows = probes.selectExpr("*", "0L AS weight", "true AS is_probe")
        return _count_in_groups(
            targets.unionByName(probe_rows), shard_keys, self._radius
        )


def _count_in_groups(rows: DataFrame, keys: list[str], radius: float) -> DataFrame:
    """Return ``x, y, n_neighbors`` for each ``is_probe`` row by summing the weights within ``radius`` in its group."""

    def count_neighbors(group: pd.DataFrame) -> pd.DataFrame:
        coords = to_coordinate_array(group, XY_AXES)
        weights = group["weight"].to_numpy()
        x, y = probes = coords[:, group["is_probe"].to_numpy()]
        counts = StripIndex(coords[:, weights > 0], radius).weight_within(
            probes, weights[weights > 0]
        )
        return pd.DataFrame({"x": x, "y": y, "n_neighbors": counts})

    return (
        spread(rows, *keys)
        .groupBy(*keys)
        .applyInPandas(count_neighbors, "x double, y double, n_neighbors bigint")
    )


def with_exact_neighbor_counts(points: DataFrame, radius: float) -> DataFrame:
    """Add ``n_neighbors``: the number of points within ``radius``, including the point itself."""
    return salted_join(points, NeighborCounter(points, radius).own_counts(), XY_AXES)


def with_approx_neighbor_counts(
    points: DataFrame, radius: float, tolerance: float = 0.1
) -> DataFrame:
    """Add ``est_neighbors``, bounded by the exact neighbor counts at ``radius * (1 -/+ tolerance)``.

    Points are snapped to cells whose diagonal is the allowed distance error, and the cell counts within
    the radius are summed one grid row at a time. Cost scales with occupied cells rather than point pairs.
    """
    side = exact_clique_cell_side(
        parse_positive_decimal("radius", radius)
        * validate_fraction("tolerance", tolerance)
    )
    radius_in_cells = radius / side
    margin = math.floor(radius_in_cells)

    def estimate_counts(tile_key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        i = cells["i"].to_numpy()
        j = cells["j"].to_numpy()
        is_home = (i >> TILE_BITS == tile_key[0]) & (j >> TILE_BITS == tile_key[1])
        sums = _sum_cells_within_radius(
            i, j, cells["count"].to_numpy(), is_home, radius_in_cells
        )
        return pd.DataFrame({"i": i[is_home], "j": j[is_home], "est_neighbors": sums})

    gridded = points.withColumns(
        {"i": cell_index("x", side), "j": cell_index("y", side)}
    )
    tiled = replicate_cells_to_tiles(
        gridded.groupBy("i", "j").count(), TILE_BITS, margin
    )
    estimates = (
        spread(tiled, *TILE)
        .groupBy(*TILE)
        .applyInPandas(estimate_counts, "i bigint, j bigint, est_neighbors bigint")
    )
    return salted_join(gridded, estimates, ["i", "j"]).drop("i", "j")


def _sum_cells_within_radius(
    i: np.ndarray, j: np.ndarray, counts: np.ndarray, mask: np.ndarray, radius: float
) -> np.ndarray:
    """Sum the cell counts within ``radius`` of each cell selected by ``mask``, using prefix sums."""
    margin = math.floor(radius)
    stride = np.ptp(j) + margin + 1
    keys = (i - i.min()) * stride + (j - j.min())
    order = np.argsort(keys)
    sorted_keys = keys[order]
    prefix_sums = np.concatenate([[0], np.cumsum(counts[order])])
    sums = np.zeros(mask.sum(), dtype=np.int64)
    for offset in range(-margin, margin + 1):
        center_keys = keys[mask] + offset * stride
        half_width = math.floor(math.sqrt(radius * radius - offset * offset))
        sums += prefix_sums[
            np.searchsorted(sorted_keys, center_keys + half_width, side="right")
        ]
        sums -= prefix_sums[
            np.searchsorted(sorted_keys, center_keys - half_width, side="left")
        ]
    return sums

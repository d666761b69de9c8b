"""Iterative outlier removal (peeling), repeated until no outliers remain.

Only outlier candidates can be removed, since points in a dense cell always have enough neighbors within
that cell. The effect of a removal propagates at most one radius per round, so a tile with a margin of
several radii can run that many rounds locally after a single shuffle.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.functions.arrays import to_coordinate_array
from outskirts.functions.geometry import BOUNDARY_TOLERANCE, XY_AXES
from outskirts.functions.strips import StripIndex
from outskirts.operators.outliers import find_outlier_candidates, with_neighbor_counts
from outskirts.operators.skew import spread
from outskirts.operators.tiles import (
    TILE,
    add_tile_index,
    is_home_tile,
    replicate_points_to_tiles,
)
from outskirts.params import parse_positive_decimal
from outskirts.workspace import materialize_with_metrics

# Tile width in radii. Candidates are sparse, so this bounds the number of rows per tile.
TILE_RADII = 192
PEELS_PER_SHUFFLE = 24


def peel_outliers(points: DataFrame, radius: float, max_neighbors: int) -> DataFrame:
    """Return ``point_id, peel_round, n_neighbors`` for every point removed by peeling.

    Each round simultaneously removes all outliers among the remaining points; ``n_neighbors``
    is the neighbor count at the time of removal. There is no limit on the number of rounds.
    """
    radius = parse_positive_decimal("radius", radius)
    side = TILE_RADII * (radius + BOUNDARY_TOLERANCE)
    margin = PEELS_PER_SHUFFLE * (radius + BOUNDARY_TOLERANCE)

    def peel_tiles(tiled: DataFrame, completed_rounds: int) -> DataFrame:
        def peel(rows: pd.DataFrame) -> pd.DataFrame:
            return _peel_tile(rows, radius, max_neighbors, completed_rounds)[
                rows["is_own"]
            ].drop(columns=["is_own", *TILE])

        tiles = spread(tiled.withColumn("is_own", is_home_tile(side)), *TILE).groupBy(
            *TILE
        )
        return tiles.applyInPandas(
            peel,
            "point_id bigint, x double, y double, n_neighbors bigint, peel_round int",
        )

    points = points.select("point_id", *XY_AXES)
    counted = with_neighbor_counts(
        find_outlier_candidates(points, radius, max_neighbors), points, radius
    )
    is_pending_removal = F.expr(f"peel_round = 0 AND n_neighbors <= {max_neighbors}")
    state = peel_tiles(replicate_points_to_tiles(counted, side, margin), 0)
    removed = []
    while True:
        state, metrics = materialize_with_metrics(
            state, n_due=F.count_if(is_pending_removal)
        )
        removed.append(
            state.where("peel_round > 0").select(
                "point_id", "peel_round", "n_neighbors"
            )
        )
        if not metrics["n_due"]:
            return reduce(DataFrame.union, removed)
        # After the first pass, only tiles with a pending removal within their margin need processing.
        active_tiles = (
            replicate_points_to_tiles(state.where(is_pending_removal), side, margin)
            .select(*TILE)
            .distinct()
        )
        remaining = state.where("peel_round = 0")
        active_points = replicate_points_to_tiles(remaining, side, margin).join(
            active_tiles, TILE, "left_semi"
        )
        inactive_points = (
            add_tile_index(remaining, side)
            .join(active_tiles, TILE, "left_anti")
            .drop(*TILE)
        )
        state = peel_tiles(active_points, len(removed) * PEELS_PER_SHUFFLE).unionByName(
            inactive_points
        )


def _peel_tile(
    rows: pd.DataFrame, radius: float, max_neighbors: int, completed_rounds: int
) -> pd.DataFrame:
    """Run the next peeling rounds on one tile's candidates; ``peel_round`` is 0 for those that remain."""
    coords = to_coordinate_array(rows, XY_AXES)
    strip_index = StripIndex(coords, radius)
    counts = rows["n_neighbors"].to_numpy().copy()
    removal_round = np.zeros(len(rows), dtype=np.int32)
    for round_number in range(
        completed_rounds + 1, completed_rounds + PEELS_PER_SHUFFLE + 1
    ):
        to_remove = (removal_round == 0) & (counts <= max_neighbors)
        if not to_remove.any():
            break
        removal_round[to_remove] = round_number
        for _, neighbors in strip_index.pairs(coords[:, to_remove]):
            np.subtract.at(counts, neighbors[removal_round[neighbors] == 0], 1)
    return rows.assign(n_neighbors=counts, peel_round=removal_round)

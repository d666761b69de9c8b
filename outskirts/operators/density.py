"""DBSCAN-style clustering of inliers and grouping of outliers, using connected components.

Graph nodes are grid cells rather than points. Cells are small enough that all points in a cell are neighbors.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.functions.arrays import to_coordinate_array
from outskirts.functions.geometry import (
    XY_AXES,
    bounding_box,
    cell_index,
    max_clique_cell_offset,
    distance,
    min_distance_to_box,
    exact_clique_cell_side,
    explode_tiles_within,
)
from outskirts.functions.strips import StripIndex
from outskirts.operators.box_tree import BoxTree
from outskirts.operators.components import merge_local_components, union_edges
from outskirts.operators.neighbors import SearchGrid
from outskirts.operators.outliers import split_outliers_and_inliers
from outskirts.operators.skew import (
    salted_join,
    find_oversized_keys,
    lookup_join,
    spread,
)
from outskirts.operators.tiles import (
    PART,
    PART_BITS,
    TILE,
    DenseTiles,
    replicate_cells_to_tiles,
)
from outskirts.params import parse_positive_decimal
from outskirts.workspace import materialize, materialize_with_metrics

CELL = ["i", "j"]

# Cells are linked in tiles of 128 x 128, or in the sub-tiles of a dense tile. Cells with more positions than
# MAX_CELL_POSITIONS are linked by tree search instead, which bounds the row count of a sub-tile.
TILE_BITS = 7
MAX_CELL_POSITIONS = 256


def cluster_by_density(
    points: DataFrame, radius: float, max_neighbors: int
) -> DataFrame:
    """Cluster points by density, adding ``kind`` and ``cluster_id``.

    Inliers are ``core`` points. They share a cluster if connected by a path of core points with hops of at
    most ``radius``, and the cluster id is their lowest ``point_id``. An outlier within ``radius`` of a core
    point is a ``border`` point and joins the nearest core point's cluster, with ties broken by lowest id.
    All other outliers are ``noise``.
    """
    outliers, inliers = split_outliers_and_inliers(points, radius, max_neighbors)
    core = materialize(_with_cells(inliers, radius))
    dense_cells = find_oversized_keys(core, CELL, MAX_CELL_POSITIONS)
    memberships = _find_tile_components(
        dense_cells.join(core, CELL, "left_anti"), radius
    )
    if not dense_cells.is_empty:
        memberships = memberships.unionByName(
            _find_dense_cell_components(
                core, dense_cells.join(core, CELL, "left_semi"), radius
            )
        )
    clusters = materialize(merge_local_components(memberships, CELL))

    nearest_cell = F.expr(
        "min_by(struct(other_i AS i, other_j AS j), (distance, other_point_id)) AS cell"
    )
    near_core = SearchGrid(radius).pairs(
        outliers.select("point_id", *XY_AXES), core.drop("weight")
    )
    border_points = (
        near_core.groupBy("point_id")
        .agg(nearest_cell)
        .select("point_id", "cell.*")
        .join(clusters, CELL)
    )
    # A cell has at most max_neighbors outliers, so they fit in a per-cell map and one join labels all points.
    outliers_by_cell = (
        _with_cells(
            outliers.join(border_points.drop(*CELL), "point_id", "left"), radius
        )
        .groupBy(*CELL)
        .agg(
            F.expr("map_from_entries(collect_list((point_id, component))) AS _outliers")
        )
    )
    labeled = salted_join(
        _with_cells(points, radius), clusters.join(outliers_by_cell, CELL, "full"), CELL
    )
    is_outlier = F.expr("map_contains_key(_outliers, point_id)")
    border_cluster_id = F.expr("try_element_at(_outliers, point_id)")
    return labeled.select(
        *points.columns,
        F.when(border_cluster_id.isNotNull(), "border")
        .when(is_outlier, "noise")
        .otherwise("core")
        .alias("kind"),
        F.when(is_outlier, border_cluster_id)
        .otherwise(F.col("component"))
        .alias("cluster_id"),
    )


def find_outlier_groups(outliers: DataFrame, radius: float) -> DataFrame:
    """Return ``group_id, n_points`` and the bounding box of each outlier group connected by hops of at most ``radius``.

    ``outliers`` must have been detected with the same radius, which bounds the number of outliers per cell.
    """
    gridded = materialize(_with_cells(outliers.select("point_id", *XY_AXES), radius))
    return (
        gridded.join(
            merge_local_components(_find_tile_components(gridded, radius), CELL), CELL
        )
        .groupBy(F.col("component").alias("group_id"))
        .agg(F.count("*").alias("n_points"), *bounding_box())
    )


def _with_cells(points: DataFrame, radius: float) -> DataFrame:
    side = exact_clique_cell_side(parse_positive_decimal("radius", radius))
    return points.withColumns({"i": cell_index("x", side), "j": cell_index("y", side)})


def _find_tile_components(points: DataFrame, radius: float) -> DataFrame:
    """Return ``i, j, piece`` for the connected components within each tile and its margin, labeled by lowest point id."""
    margin = max_clique_cell_offset(radius)
    tiled = replicate_cells_to_tiles(
        points.select("point_id", *XY_AXES, *CELL), TILE_BITS, margin
    )
    tiled = DenseTiles(tiled).split(
        tiled,
        [explode_tiles_within(index, margin, TILE_BITS - PART_BITS) for index in CELL],
    )
    tiles = spread(tiled, *TILE, *PART).groupBy(*TILE, *PART)
    return tiles.applyInPandas(
        lambda tile: _link_cells(tile, radius), "i bigint, j bigint, piece bigint"
    )


def _link_cells(tile: pd.DataFrame, radius: float) -> pd.DataFrame:
    """Link cells using one representative each, then compare all points only for nearby cells still disconnected."""
    tile = tile.sort_values("point_id")
    cell_ids = tile.groupby(CELL, sort=False).ngroup().to_numpy()
    _, first_indices = np.unique(cell_ids, return_index=True)
    coords = to_coordinate_array(tile, XY_AXES)
    representatives = coords[:, first_indices]

    roots = np.arange(len(first_indices))
    for a, b in StripIndex(representatives, radius).pairs(representatives):
        roots = union_edges(roots, a, b)
    # If two cells contain neighboring points, their representatives are at most a radius plus two diagonals apart.
    is_unresolved = np.zeros(len(first_indices), dtype=bool)
    for a, b in StripIndex(representatives, 3 * radius).pairs(representatives):
        is_unresolved[a[roots[a] != roots[b]]] = True
    unresolved_indices = np.flatnonzero(is_unresolved[cell_ids])
    for a, b in StripIndex(coords[:, unresolved_indices], radius).pairs(
        coords[:, unresolved_indices]
    ):
        roots = union_edges(
            roots, cell_ids[unresolved_indices[a]], cell_ids[unresolved_indices[b]]
        )
    return tile.iloc[first_indices][CELL].assign(
        piece=tile["point_id"].to_numpy()[first_indices[roots]]
    )


def _find_dense_cell_components(
    core: DataFrame, dense_positions: DataFrame, radius: float
) -> DataFrame:
    """Return ``i, j, piece``, grouping each dense cell with the cells that contain a neighbor of any of its positions.

    The dense cell's representative and bounding box resolve nearly all candidates; a tree search resolves the rest.
    """
    dense_cells = dense_positions.groupBy(*CELL).agg(
        F.min(F.struct("point_id", *XY_AXES, *CELL)).alias("leader"), *bounding_box()
    )
    replicated = replicate_cells_to_tiles(
        dense_cells, tile_bits=0, margin=max_clique_cell_offset(radius)
    )
    neighbor_cells = replicated.drop(*CELL).withColumnsRenamed(
        {"tile_i": "i", "tile_j": "j"}
    )
    candidates = salted_join(
        core.select(*CELL, *XY_AXES), materialize(neighbor_cells), CELL
    )
    candidates = candidates.where(min_distance_to_box() <= radius).withColumn(
        "piece", F.col("leader.point_id")
    )
    is_near_representative = distance(XY_AXES, ["leader.x", "leader.y"]) <= radius
    pairs, metrics = materialize_with_metrics(
        candidates.groupBy(*CELL, "piece", "leader").agg(
            F.bool_or(is_near_representative).alias("is_linked")
        ),
        n_open=F.expr("count_if(NOT is_linked)"),
    )
    linked = pairs.where("is_linked").select(*CELL, "piece")
    if not metrics["n_open"]:
        return linked
    unresolved = pairs.where("NOT is_linked")
    targets = lookup_join(
        dense_positions,
        unresolved.select("leader.i", "leader.j", "piece").distinct(),
        CELL,
    )
    probes = lookup_join(
        core.select(*CELL, *XY_AXES), unresolved.select(*CELL, "piece"), CELL
    )
    matches = BoxTree(targets, "point_id", by=["piece"]).kth_nearest(
        probes, within=radius
    )
    return linked.union(matches.select(*CELL, "piece").distinct())

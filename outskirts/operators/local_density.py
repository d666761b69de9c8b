"""Local outlier factor (Breunig et al., 2000), computed from the exact nearest neighbors of every position.

Positions are partitioned into ``BoxTree`` blocks, whose size is fixed regardless of density. A search of its own
block gives each position an upper bound on its search radius, so it only probes other blocks within that radius.
The neighbors found there form its block's *halo*. A block and its halo contain all neighbors of the block's
positions, so each later step recomputes them within a task. That is cheaper than shuffling ``k`` edges per position.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.functions.arrays import to_coordinate_array, lengths
from outskirts.functions.geometry import XY_AXES
from outskirts.operators.box_tree import BoxTree
from outskirts.operators.neighbors import aggregate_by_position
from outskirts.operators.skew import (
    salted_join,
    top_n_per_group,
    salt_large_groups,
    spread,
)
from outskirts.params import parse_positive_int
from outskirts.workspace import materialize

MIN_SPREAD = 1e-12

VISITORS_PER_BLOCK = 50_000

# Below this many pairs, brute-force comparison is faster than further pruning.
TABLE_PAIRS = 16_384

_POSITIONS = "x double, y double, block bigint"
_LINKS = (
    "x double, y double, home bigint, other_x double, other_y double, distance double"
)

# Takes a block's rows followed by its halo rows, plus the neighbor indices and distances of each block row,
# nearest first. Returns one value per position in the block.
_MetricFn = Callable[[pd.DataFrame, np.ndarray, np.ndarray], np.ndarray]


def find_block_halos(tree: BoxTree, k: int) -> DataFrame:
    """Return ``x, y, block`` for positions outside each block that may be among the ``k`` nearest of one inside.

    A halo has at most ``k`` positions per position in its block, and is usually much smaller than the block.
    """

    def with_search_radius(block: pd.DataFrame) -> pd.DataFrame:
        return block.assign(
            reach=(
                _find_knn(block, len(block), k)[1][:, -1] if len(block) > k else np.inf
            )
        )

    targets = tree.members.select(*XY_AXES, "block")
    search_radii = (
        spread(targets, "block")
        .groupBy("block")
        .applyInPandas(with_search_radius, f"{_POSITIONS}, reach double")
    )
    boundary_probes = tree.reaching_out(search_radii, "reach").withColumnRenamed(
        "block", "home"
    )
    remote_probes = materialize(
        tree.blocks_within(boundary_probes, "reach").where("block != home")
    )
    *sides, keys = salt_large_groups(
        remote_probes, targets, ["block"], VISITORS_PER_BLOCK
    )
    remote_probes, targets = (spread(side, *keys).groupBy(*keys) for side in sides)
    cross_block_pairs = remote_probes.cogroup(targets).applyInPandas(
        lambda probes, block: _find_cross_block_neighbors(probes, block, k), _LINKS
    )
    nearest = top_n_per_group(
        cross_block_pairs, XY_AXES, ["distance", "other_x", "other_y"], k
    )
    return nearest.selectExpr(
        "other_x AS x", "other_y AS y", "home AS block"
    ).distinct()


def local_outlier_factors(points: DataFrame, k: int) -> DataFrame:
    """Add ``k_distance`` and ``outlier_factor``, both null with ``k`` or fewer positions. Coincident points count once.

    The reachability distance to a neighbor is the larger of the actual distance and that neighbor's ``k_distance``.
    A position's factor is the average ratio of its mean reachability distance to that of each of its ``k``
    neighbors. It is close to 1 in regions of uniform density.
    """
    tree = BoxTree(aggregate_by_position(points), "point_id")
    if tree.n_positions <= parse_positive_int("k", k):
        return points.selectExpr(
            "*", "double(NULL) AS k_distance", "double(NULL) AS outlier_factor"
        )

    halos = materialize(find_block_halos(tree, k))
    k_distances = materialize(
        _compute_metrics(
            tree.members.select(*XY_AXES, "block"), halos, k, k_distance=_k_distances
        )
    )
    mean_reachability = materialize(
        _compute_metrics(k_distances, halos, k, spread=_mean_reachability_distances)
    )
    factors = _compute_metrics(
        mean_reachability,
        halos,
        k,
        k_distance=_k_distances,
        outlier_factor=_local_outlier_factors,
    )
    return salted_join(points, factors.drop("block"), XY_AXES)


def _compute_metrics(
    positions: DataFrame, halos: DataFrame, k: int, **metrics: _MetricFn
) -> DataFrame:
    """Return ``x, y, block`` and the named ``metrics``, which can read all columns of a position and its neighbors."""
    key_cols = [*XY_AXES, "block"]

    def compute_block_metrics(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("on_rim", kind="stable")
        block_rows = rows.loc[~rows["on_rim"], key_cols]
        neighbors, distances = _find_knn(rows, len(block_rows), k)
        return block_rows.assign(
            **{
                name: metric_fn(rows, neighbors, distances)
                for name, metric_fn in metrics.items()
            }
        )

    if set(positions.columns) != set(key_cols):
        # A position appears in each halo at most once, so this join has no hot keys.
        halos = halos.join(positions.drop("block"), list(XY_AXES))
    rows = positions.withColumn("on_rim", F.lit(False)).unionByName(
        halos.withColumn("on_rim", F.lit(True))
    )
    schema = ", ".join([_POSITIONS, *(f"{name} double" for name in metrics)])
    return (
        spread(rows, "block")
        .groupBy("block")
        .applyInPandas(compute_block_metrics, schema)
    )


def _k_distances(
    rows: pd.DataFrame, neighbors: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    return distances[:, -1]


def _mean_reachability_distances(
    rows: pd.DataFrame, neighbors: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    return np.maximum(
        _row_means(np.maximum(distances, rows["k_distance"].to_numpy()[neighbors])),
        MIN_SPREAD,
    )


def _local_outlier_factors(
    rows: pd.DataFrame, neighbors: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    mean_reachability = rows["spread"].to_numpy()
    return _row_means(
        mean_reachability[: len(neighbors), None] / mean_reachability[neighbors]
    )


def _row_means(values: np.ndarray) -> np.ndarray:
    # Sum sequentially in sorted order so the result is bitwise reproducible across machines.
    return np.sort(values, axis=1).cumsum(axis=1)[:, -1] / values.shape[1]


def _find_knn(
    positions: pd.DataFrame, n_probes: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and distances of the ``k`` nearest neighbors of the first ``n_probes`` positions.

    A position is not its own neighbor. Ties are broken by lowest x, then y.
    """
    coords = to_coordinate_array(positions, XY_AXES)
    coord_order = np.lexsort(coords[::-1])
    matches = _nearest(
        coords[:, :n_probes],
        np.full(n_probes, np.inf),
        coords.take(coord_order, axis=1),
        k,
    )
    probe_idx, target_idx, distances = map(np.concatenate, zip(*matches, strict=True))
    neighbor_idx = coord_order[target_idx]
    # Each probe's matches arrive in target order, which this stable sort preserves for ties. The self-match sorts first.
    order = np.lexsort((np.where(neighbor_idx == probe_idx, -1, distances), probe_idx))
    top_k = order[
        np.searchsorted(probe_idx[order], np.arange(n_probes))[:, None]
        + np.arange(1, k + 1)
    ]
    return neighbor_idx[top_k], distances[top_k]


def _find_cross_block_neighbors(
    probes: pd.DataFrame, block: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return each probe's ``k`` nearest positions in another block, including ties, within its ``reach``."""
    if probes.empty:
        return pd.DataFrame()
    matches = _nearest(
        to_coordinate_array(probes, XY_AXES),
        probes["reach"].to_numpy(),
        to_coordinate_array(block, XY_AXES),
        k - 1,
    )
    probe_idx, target_idx, distances = map(np.concatenate, zip(*matches, strict=True))
    neighbor_coords = {
        f"other_{axis}": block[axis].to_numpy()[target_idx] for axis in XY_AXES
    }
    return (
        probes[[*XY_AXES, "home"]]
        .iloc[probe_idx]
        .assign(**neighbor_coords, distance=distances)
    )


def _nearest(
    probes: np.ndarray, search_radii: np.ndarray, targets: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Find nearest targets by repeatedly bisecting the probes and pruning targets far from each half's bounding box."""
    stack = [(np.arange(probes.shape[1]), np.arange(targets.shape[1]))]
    while stack:
        probe_idx, candidate_idx = stack.pop()
        probe_coords = probes.take(probe_idx, axis=1)
        candidate_coords = targets.take(candidate_idx, axis=1)
        low = probe_coords.min(axis=1, keepdims=True)
        high = probe_coords.max(axis=1, keepdims=True)
        max_distance = min(
            search_radii[probe_idx].max(),
            _kth(
                lengths(np.maximum(candidate_coords - low, high - candidate_coords)), k
            ),
        )
        candidate_idx = candidate_idx[
            lengths(
                np.maximum(
                    np.maximum(low - candidate_coords, candidate_coords - high), 0
                )
            )
            <= max_distance
        ]
        if len(probe_idx) * len(candidate_idx) > TABLE_PAIRS and len(probe_idx) > 1:
            order = np.argsort(probe_coords[(high - low).argmax()])
            stack += [
                (probe_idx[half], candidate_idx) for half in np.array_split(order, 2)
            ]
        else:
            distances = lengths(
                probe_coords[:, :, None] - targets.take(candidate_idx, axis=1)[:, None]
            )
            row, column = np.nonzero(
                distances
                <= np.minimum(search_radii[probe_idx], _kth(distances, k))[:, None]
            )
            yield probe_idx[row], candidate_idx[column], distances[row, column]


def _kth(values: np.ndarray, k: int) -> np.ndarray | float:
    """Return the ``k``-th smallest value (zero-based) along the last axis, or infinity if there are too few."""
    return np.partition(values, k)[..., k] if values.shape[-1] > k else np.inf

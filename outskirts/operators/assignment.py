"""Nearest-center assignment and covering radii.

Small center sets are inlined in a single expression. Medium sets, up to a size limit, are broadcast and searched
within each task. Neither strategy shuffles the points. Larger center sets are searched with a ``BoxTree``.
All three strategies give the same results.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.functions.arrays import to_coordinate_array, rebatch, lengths
from outskirts.functions.geometry import XY_AXES, distance_sql
from outskirts.functions.literals import explode_values
from outskirts.operators.box_tree import BoxTree
from outskirts.workspace import materialize

MAX_LITERAL_VALUES = 64
MAX_BROADCAST_VALUES = 200_000

# Below this many point-center pairs, brute force is faster than further pruning.
BLOCK_PAIRS = 32_768

# Points per assignment batch: large enough for pruning to pay off, small enough to stream results.
ASSIGNED_ROWS = 30_000

# Center sets searched per scan when they cannot be broadcast. Limits how many times each point is replicated.
SETS_PER_SCAN = 8


def find_nearest_centers(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest center (ties: lowest) and the distance to it.

    The points are recursively bisected. Each half prunes the centers whose minimum distance to its
    bounding box exceeds another center's maximum distance to that box.
    """
    center_indices = np.empty(points.shape[1], dtype=np.int64)
    distances = np.empty(points.shape[1])
    stack = (
        [(np.arange(points.shape[1]), np.arange(centers.shape[1]))]
        if points.size
        else []
    )
    while stack:
        rows, candidates = stack.pop()
        block = points.take(rows, axis=1)
        center_coords = centers.take(candidates, axis=1)
        low = block.min(axis=1, keepdims=True)
        high = block.max(axis=1, keepdims=True)
        lower_bounds = lengths(
            np.maximum(np.maximum(low - center_coords, center_coords - high), 0)
        )
        candidates = candidates[
            lower_bounds
            <= lengths(np.maximum(center_coords - low, high - center_coords)).min()
        ]
        if (
            len(rows) * len(candidates) > BLOCK_PAIRS
            and min(len(rows), len(candidates)) > 1
        ):
            middle = len(rows) // 2
            order = np.argpartition(block[(high - low).argmax()], middle)
            stack += [
                (rows[order[:middle]], candidates),
                (rows[order[middle:]], candidates),
            ]
        else:
            distance_matrix = lengths(
                block[:, None, :] - centers.take(candidates, axis=1)[:, :, None]
            )
            distances[rows] = min_distances = distance_matrix.min(axis=0)
            center_indices[rows] = candidates[
                (distance_matrix == min_distances).argmax(axis=0)
            ]
    return center_indices, distances


def _collect_if_small(centers: DataFrame, axes: Sequence[str]) -> pd.DataFrame | None:
    """Collect the centers to the driver, or return None if there are too many to broadcast."""
    max_rows = MAX_BROADCAST_VALUES // len(axes)
    head = centers.limit(max_rows + 1).toArrow()
    return head.to_pandas() if head.num_rows <= max_rows else None


def assign_to_centers(
    points: DataFrame,
    centers: DataFrame,
    center_id: str = "center_id",
    axes: Sequence[str] = XY_AXES,
) -> DataFrame:
    """Add the ``center_id`` of each point's nearest center (ties: lowest) and the ``distance`` to it.

    Rows in ``points`` must be distinct, e.g. by having a unique id. The result is empty if there are no centers.
    """
    centers_pdf = _collect_if_small(centers.select(center_id, *axes), axes)
    if centers_pdf is None:
        center_coords = centers.groupBy(*axes).agg(
            F.min(center_id).alias(center_id), F.count("*").alias("weight")
        )
        return (
            BoxTree(center_coords, center_id, axes)
            .kth_nearest(points)
            .withColumnRenamed("nearest_id", center_id)
        )
    centers_pdf = centers_pdf.sort_values(center_id)
    ids, center_coords, id_type = (
        centers_pdf[center_id].to_numpy(),
        to_coordinate_array(centers_pdf, axes),
        dict(centers.dtypes)[center_id],
    )
    if 0 < center_coords.size <= MAX_LITERAL_VALUES:
        distances = [
            distance_sql(axes, [f"({value!r}d)" for value in center])
            for center in center_coords.T.tolist()
        ]
        nearest_index = (
            F.array_position("_distances", F.array_min("_distances")).cast("int") - 1
        )
        nearest_id = (
            F.get(F.lit(ids.tolist()), nearest_index).cast(id_type).alias(center_id)
        )
        with_distances = points.withColumn(
            "_distances", F.expr(f"array({', '.join(distances)})")
        )
        return with_distances.select(
            *points.columns, nearest_id, F.array_min("_distances").alias("distance")
        )

    @F.pandas_udf(f"{center_id} {id_type}, distance double")
    def find_nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rebatch(batches, ASSIGNED_ROWS):
            center_indices, distances = find_nearest_centers(
                to_coordinate_array(batch, axes), center_coords
            )
            yield pd.DataFrame({center_id: ids[center_indices], "distance": distances})

    assignable_points = points.where(F.lit(not centers_pdf.empty))
    return assignable_points.withColumn(
        "_nearest", find_nearest(F.struct(*axes))
    ).select(*points.columns, "_nearest.*")


def compute_cluster_extents(assigned: DataFrame, *keys: str) -> DataFrame:
    """Return ``n_points`` and ``radius`` (the maximum distance) for each group of assigned points."""
    return assigned.groupBy(*keys).agg(
        F.count("*").alias("n_points"), F.max("distance").alias("radius")
    )


def compute_covering_radius(
    points: DataFrame, centers: DataFrame, axes: Sequence[str] = XY_AXES
) -> float | None:
    """Return the maximum distance from a point to its nearest center, or None if either input is empty."""
    centers_with_dummy_id = centers.select(F.lit(0).alias("_center"), *axes)
    return (
        compute_cluster_extents(
            assign_to_centers(points, centers_with_dummy_id, "_center", axes)
        )
        .first()
        .radius
    )


def compute_covering_radii(
    points: DataFrame,
    centers: DataFrame,
    set_col: str,
    id_col: str = "point_id",
    axes: Sequence[str] = XY_AXES,
) -> DataFrame:
    """Return each center set's covering ``radius`` and ``farthest_id``, the lowest point id at that distance.

    If the centers can be broadcast, all sets share one scan of the points. The result is empty if there are no points.
    """

    def aggregate_radii(assigned: DataFrame) -> DataFrame:
        farthest_id = F.min_by(id_col, F.struct(-F.col("distance"), id_col))
        return assigned.groupBy(set_col).agg(
            F.max("distance").alias("radius"), farthest_id.alias("farthest_id")
        )

    points = points.select(id_col, *axes)
    centers_pdf = _collect_if_small(centers.select(set_col, *axes), axes)
    if centers_pdf is None:
        center_coords = centers.groupBy(set_col, *axes).agg(
            F.lit(0).alias("_site"), F.count("*").alias("weight")
        )
        tree = BoxTree(center_coords, "_site", axes, [set_col])
        set_ids = (
            row[0] for row in centers.select(set_col).distinct().toLocalIterator()
        )
        replicated_dfs = (
            points.withColumn(set_col, explode_values(group))
            for group in batched(set_ids, SETS_PER_SCAN)
        )
        return reduce(
            DataFrame.unionByName,
            (
                materialize(aggregate_radii(tree.kth_nearest(df)))
                for df in replicated_dfs
            ),
        )
    center_sets = {
        set_id: to_coordinate_array(rows, axes)
        for set_id, rows in centers_pdf.groupby(set_col)
    }

    def find_farthest_points(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rebatch(batches, ASSIGNED_ROWS):
            ids = batch[id_col].to_numpy()
            coords = to_coordinate_array(batch, axes)
            for set_id, center_coords in center_sets.items():
                _, distances = find_nearest_centers(coords, center_coords)
                radius = distances.max()
                yield pd.DataFrame(
                    [
                        {
                            set_col: set_id,
                            id_col: ids[distances == radius].min(),
                            "distance": radius,
                        }
                    ]
                )

    set_type = centers.schema[set_col].dataType.simpleString()
    return aggregate_radii(
        points.mapInPandas(
            find_farthest_points,
            f"{set_col} {set_type}, {id_col} bigint, distance double",
        )
    )

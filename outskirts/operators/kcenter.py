"""k-center clustering: select k points as centers to minimize the maximum distance to the nearest center.

The two-stage method (Malkomes et al., 2015) runs a farthest-first traversal on each group of points, and
then on the union of the resulting coresets. Its radius is at most four times the optimum.
"""

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.functions.arrays import to_coordinate_array
from outskirts.functions.geometry import XY_AXES
from outskirts.functions.literals import explode_values
from outskirts.functions.randomness import random_bits
from outskirts.operators.assignment import (
    assign_to_centers,
    compute_cluster_extents,
    find_nearest_centers,
)
from outskirts.operators.ordering import with_row_index
from outskirts.operators.packing import pack_rows, unpack
from outskirts.operators.skew import lookup_join
from outskirts.operators.traversal import traverse, traverse_groups
from outskirts.params import DEFAULT_SEED, parse_positive_int
from outskirts.workspace import materialize


def with_random_groups(
    points: DataFrame, n_groups: int, id_col: str = "point_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a random ``group_id`` that distributes points evenly regardless of the id distribution."""
    group_id = F.pmod(
        random_bits("group", id_col, seed),
        F.lit(parse_positive_int("n_groups", n_groups)),
    )
    return points.withColumn("group_id", group_id.cast("int"))


def with_id_groups(
    points: DataFrame, n_groups: int, id_col: str = "point_id"
) -> DataFrame:
    """Add ``group_id`` as the id modulo ``n_groups``, so other tools can reproduce the grouping."""
    group_id = F.pmod(id_col, F.lit(parse_positive_int("n_groups", n_groups)))
    return points.withColumn("group_id", group_id.cast("int"))


def build_coreset(
    grouped: DataFrame, k: int, id_col: str = "point_id", axes: Sequence[str] = XY_AXES
) -> DataFrame:
    """Build the first-stage coreset of up to ``k`` weighted centers per ``group_id``."""
    coreset = traverse_groups(grouped, k, "group_id", id_col, axes)
    return coreset.select("group_id", "center_rank", id_col, *axes, "weight")


def select_two_stage_centers(
    points: DataFrame,
    k: int,
    n_groups: int,
    id_col: str = "point_id",
    axes: Sequence[str] = XY_AXES,
    seed: int | None = None,
) -> DataFrame:
    """Select and materialize up to ``k`` distinct centers with their ``center_rank``, id and coordinates.

    Points are grouped randomly if ``seed`` is given, and by id modulo ``n_groups`` otherwise.
    """
    points = points.select(id_col, *axes)
    if seed is None:
        grouped = with_id_groups(points, n_groups, id_col)
    else:
        grouped = with_random_groups(points, n_groups, id_col, seed)
    centers = traverse_groups(
        build_coreset(grouped, k, id_col, axes),
        k,
        None,
        id_col,
        axes,
        max_group_rows=k * n_groups,
    )
    return materialize(centers.select("center_rank", id_col, *axes))


def select_two_stage_centers_per_k(
    points: DataFrame, k_values: Sequence[int], n_groups: int
) -> DataFrame:
    """Select centers for several values of k from one coreset, returning ``k, center_rank, point_id, x, y``.

    The coreset can be reused because a shorter traversal is a prefix of a longer one.
    """
    coreset = build_coreset(with_id_groups(points, n_groups), max(k_values))
    candidates = coreset.withColumn("k", explode_values(k_values)).where(
        "center_rank <= k"
    )
    centers = traverse_groups(
        candidates, max(k_values), "k", max_group_rows=max(k_values) * n_groups
    )
    return centers.where("center_rank <= k").select(
        "k", "center_rank", "point_id", *XY_AXES
    )


def describe_clusters(
    points: DataFrame, centers: DataFrame, axes: Sequence[str] = XY_AXES
) -> DataFrame:
    """Add each cluster's size (``n_points``) and maximum member distance (``radius``) to the ranked ``centers``."""
    extents = compute_cluster_extents(
        assign_to_centers(points, centers, "center_rank", axes), "center_rank"
    )
    return centers.join(extents, "center_rank", "left").fillna({"n_points": 0})


def select_additional_centers(
    points: DataFrame, centers: DataFrame, k: int
) -> DataFrame:
    """Select up to ``k`` more centers by resuming the traversal from ``centers``; empty if ``centers`` is empty."""
    distances = assign_to_centers(points, centers).select(
        "point_id", *XY_AXES, F.col("distance").alias("gap")
    )
    return traverse(distances, k)


def refine_with_kmeans(
    points: DataFrame,
    centers: DataFrame,
    n_iterations: int,
    axes: Sequence[str] = XY_AXES,
) -> DataFrame:
    """Refine the ranked ``centers`` with Lloyd's algorithm, leaving centers of empty clusters unchanged.

    Each iteration scans the points once, and tasks emit only partial sums per center.
    """
    packed = materialize(pack_rows(points.select(*axes)))
    centroids = (
        centers.select("center_rank", *axes)
        .toArrow()
        .to_pandas()
        .set_index("center_rank")
        .sort_index()
    )
    for _ in range(n_iterations):
        new_centroids = _compute_cluster_means(packed, centroids).combine_first(
            centroids
        )
        if new_centroids.equals(centroids):
            break
        centroids = new_centroids
    return points.sparkSession.createDataFrame(
        pa.Table.from_pandas(centroids.reset_index())
    )


def _compute_cluster_means(packed: DataFrame, centers: pd.DataFrame) -> pd.DataFrame:
    axes = list(centers.columns)

    def sum_by_center(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in unpack(batches):
            labels, _ = find_nearest_centers(
                to_coordinate_array(chunk, axes), to_coordinate_array(centers, axes)
            )
            yield chunk.assign(center_rank=centers.index[labels], n=1).groupby(
                "center_rank", as_index=False
            ).sum()

    sums = packed.mapInPandas(
        sum_by_center,
        "center_rank int, n bigint" + "".join(f", {axis} double" for axis in axes),
    )
    means = sums.groupBy("center_rank").agg(
        *(F.expr(f"sum({axis}) / sum(n) AS {axis}") for axis in axes)
    )
    return means.toArrow().to_pandas().set_index("center_rank")


def compute_distance_stats(
    assigned: DataFrame, center_id: str = "center_id", id_col: str = "point_id"
) -> DataFrame:
    """Return ``n_points, mean_distance, median_distance, radius`` for each non-empty cluster.

    Uses the lower median. It is read from one balanced global sort to avoid skew, since a single
    cluster may contain most of the points.
    """
    members = materialize(assigned.select(center_id, "distance", id_col))
    indexed, _ = with_row_index(members, members.columns, "_place")
    summary = indexed.groupBy(center_id).agg(
        F.count("*").alias("n_points"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("radius"),
        F.expr("min(_place) + (count(*) - 1) DIV 2 AS _place"),
    )
    distances = indexed.select("_place", F.col("distance").alias("median_distance"))
    return lookup_join(distances, summary, ["_place"]).drop("_place")

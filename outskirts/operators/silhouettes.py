"""Mean silhouette scores of 2D clusters (Rousseeuw, 1987), without computing all pairwise distances.

Each cluster is reduced to a few hundred weighted centroids. Spark first aggregates its points into cells that are
small relative to their distance from the cluster mean. This preserves the effect of distant outliers on mean
distances, which sampling would miss. The cells are then grouped into microclusters, with the finest resolution
where weight is concentrated. The centroid approximation has only second-order error, which typically changes a
silhouette score by about 0.001.
"""

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.functions.arrays import to_coordinate_array, lengths
from outskirts.functions.geometry import XY_AXES, distance
from outskirts.operators.skew import lookup_join, spread
from outskirts.workspace import materialize

# Maximum cell side as a fraction of its distance from the cluster mean, or of the members' mean distance if larger.
CELL_SIDE_FRACTION = 1 / 64

MICROCLUSTERS_PER_CLUSTER = 384


def compute_cluster_silhouettes(members: DataFrame, cluster_col: str) -> DataFrame:
    """Return ``cluster_col``, ``n_points`` and ``silhouette``, the mean of (b - a) / max(a, b) per cluster.

    Here a is a point's mean distance to the rest of its cluster, and b is its smallest mean distance to another
    cluster. The score is 0 for singleton clusters, or if there is only one cluster. Only the microclusters are
    collected to the driver.
    """
    key_schema = f"{cluster_col} {dict(members.dtypes)[cluster_col]}"
    cells = spread(
        _aggregate_to_cells(
            materialize(members.select(cluster_col, *XY_AXES)), cluster_col
        ),
        cluster_col,
    )
    microclusters = materialize(
        cells.groupBy(cluster_col).applyInPandas(
            _build_microclusters, f"{key_schema}, x double, y double, weight bigint"
        )
    )
    clusters = {
        cluster_id: (to_coordinate_array(rows, XY_AXES), rows["weight"].to_numpy())
        for cluster_id, rows in microclusters.toArrow().to_pandas().groupby(cluster_col)
    }

    def score_cluster(group: pd.DataFrame) -> pd.DataFrame:
        cluster_id = group[cluster_col].iloc[0]
        silhouette = _mean_silhouette(
            *clusters[cluster_id],
            [other for other_id, other in clusters.items() if other_id != cluster_id],
        )
        return pd.DataFrame(
            [
                {
                    cluster_col: cluster_id,
                    "n_points": group["weight"].sum(),
                    "silhouette": silhouette,
                }
            ]
        )

    return (
        spread(microclusters, cluster_col)
        .groupBy(cluster_col)
        .applyInPandas(
            score_cluster, f"{key_schema}, n_points bigint, silhouette double"
        )
    )


def _aggregate_to_cells(members: DataFrame, cluster_col: str) -> DataFrame:
    means = members.groupBy(cluster_col).agg(
        F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y")
    )
    centered = lookup_join(members, means, [cluster_col]).withColumn(
        "away", distance(XY_AXES, ["mean_x", "mean_y"])
    )
    scaled = lookup_join(
        centered,
        centered.groupBy(cluster_col).agg(F.avg("away").alias("scale")),
        [cluster_col],
    )
    side = F.expr(
        f"pow(2, floor(log2(greatest(away, scale, 1e-200d)))) * {CELL_SIDE_FRACTION}d"
    )
    indexes = [F.floor(F.expr(f"{axis} - mean_{axis}") / side) for axis in XY_AXES]
    centroid = [
        F.expr(f"min(mean_{axis}) + avg({axis} - mean_{axis}) AS {axis}")
        for axis in XY_AXES
    ]
    cells = scaled.groupBy(cluster_col, side, *indexes).agg(
        *centroid, F.count("*").alias("weight")
    )
    return cells.select(cluster_col, *XY_AXES, "weight")


def _build_microclusters(cells: pd.DataFrame) -> pd.DataFrame:
    """Build microclusters by repeatedly bisecting the one with the largest total distance to its centroid."""
    cells = cells.sort_values(list(XY_AXES))
    coords = to_coordinate_array(cells, XY_AXES)
    weights = cells["weight"].to_numpy()

    def make_heap_entry(rows: np.ndarray) -> tuple[float, int, np.ndarray, np.ndarray]:
        offsets = coords[:, rows] - coords[:, rows[:1]]
        mean_offset = offsets @ weights[rows] / weights[rows].sum()
        return (
            -lengths(offsets - mean_offset[:, None]) @ weights[rows],
            rows[0],
            rows,
            coords[:, rows[0]] + mean_offset,
        )

    heap = [make_heap_entry(np.arange(len(cells)))]
    while len(heap) < MICROCLUSTERS_PER_CLUSTER and heap[0][0] < 0:
        _, _, rows, centroid = heapq.heappop(heap)
        axis = (np.abs(coords[:, rows] - centroid[:, None]) @ weights[rows]).argmax()
        values = coords[axis, rows]
        is_upper = (values > values.min()) & (
            values >= min(centroid[axis], values.max())
        )
        heapq.heappush(heap, make_heap_entry(rows[is_upper]))
        heapq.heappush(heap, make_heap_entry(rows[~is_upper]))
    _, first_rows, microclusters, centroids = zip(*heap, strict=True)
    x, y = np.transpose(centroids)
    return cells.iloc[list(first_rows)].assign(
        x=x, y=y, weight=[weights[rows].sum() for rows in microclusters]
    )


def _mean_silhouette(
    coords: np.ndarray,
    weights: np.ndarray,
    other_clusters: list[tuple[np.ndarray, np.ndarray]],
) -> float:
    def sum_distances(centroids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return lengths(coords[:, :, None] - centroids[:, None, :]) @ counts

    if weights.sum() == 1 or not other_clusters:
        return 0.0
    intra_dist = sum_distances(coords, weights) / (weights.sum() - 1)
    inter_dist = np.full(len(weights), np.inf)
    # The distance to a cluster's mean is a lower bound on the mean distance to its points, which prunes most clusters.
    lower_bounds = [
        lengths(coords - np.average(centroids, axis=1, weights=counts)[:, None])
        for centroids, counts in other_clusters
    ]
    for lower_bound, (centroids, counts) in sorted(
        zip(lower_bounds, other_clusters, strict=True), key=lambda pair: pair[0].min()
    ):
        if (lower_bound < inter_dist).any():
            inter_dist = np.minimum(
                inter_dist, sum_distances(centroids, counts) / counts.sum()
            )
    return float(
        np.average(
            (inter_dist - intra_dist)
            / np.maximum(np.maximum(intra_dist, inter_dist), 1e-300),
            weights=weights,
        )
    )

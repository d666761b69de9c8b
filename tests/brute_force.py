"""Brute-force reference implementations using a full distance matrix. Points are ``(id, *coordinates)``."""

import math
import random
from itertools import combinations

import numpy as np

from tests.awkward_tables import generate_positions


def edge_case_points(seed: int = 1) -> list[tuple]:
    return [
        (7 * i - 900, *position)
        for i, position in enumerate(generate_positions(random.Random(seed)))
    ]


def pairwise_distances(left: list[tuple], right: list[tuple]) -> np.ndarray:
    a, b = (np.array([row[1:] for row in rows], dtype=float) for rows in (left, right))
    return np.sqrt(
        sum((a[:, None, axis] - b[None, :, axis]) ** 2 for axis in range(a.shape[1]))
    )


def count_neighbors(points: list[tuple], radius: float) -> dict[int, int]:
    counts = (pairwise_distances(points, points) <= radius).sum(axis=1)
    return {point[0]: int(count) for point, count in zip(points, counts, strict=True)}


def outliers(
    points: list[tuple], radius: float, max_neighbors: int
) -> list[tuple[int, int]]:
    return sorted(
        entry
        for entry in count_neighbors(points, radius).items()
        if entry[1] <= max_neighbors
    )


def farthest_first_traversal(points: list[tuple], k: int) -> list[tuple]:
    """Return ``center_rank, id, radius, weight`` for each selected center."""
    points = sorted(points)
    distances = pairwise_distances(points, points)
    center_indices = [0]
    while len(center_indices) < k and distances[center_indices].min(axis=0).max() > 0:
        center_indices.append(int(distances[center_indices].min(axis=0).argmax()))
    weights = np.bincount(distances[center_indices].argmin(axis=0))
    return [
        (
            rank,
            points[index][0],
            distances[center_indices[:rank]].min(axis=0).max(),
            weights[rank - 1],
        )
        for rank, index in enumerate(center_indices, start=1)
    ]


def radius(points: list[tuple], centers: list[tuple], z: int = 0) -> float:
    """Return the covering radius, excluding the ``z`` points farthest from their nearest center."""
    return np.sort(pairwise_distances(points, centers).min(axis=1))[-1 - z]


def optimal_radius(points: list[tuple], k: int, z: int = 0) -> float:
    distances = pairwise_distances(points, points)
    return min(
        np.sort(distances[list(centers)].min(axis=0))[-1 - z]
        for centers in combinations(range(len(points)), k)
    )


def grid_bounds(
    points: list[tuple], radius: float, max_neighbors: int
) -> tuple[int, int]:
    """Return ``n_sure, n_uncertain``, using Python integers for cell indices to avoid overflow."""
    cell_size = radius / (2 * math.sqrt(2))
    cells = [
        (math.floor(x / cell_size), math.floor(y / cell_size)) for _, x, y in points
    ]
    cell_distances = [
        [max(abs(i - other_i), abs(j - other_j)) for other_i, other_j in cells]
        for i, j in cells
    ]
    n_sure, n_candidates = (
        sum(
            sum(dist <= max_dist for dist in row) <= max_neighbors
            for row in cell_distances
        )
        for max_dist in (3, 1)
    )
    return n_sure, n_candidates - n_sure


def connected_components(points: list[tuple], radius: float) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, where edges join points within ``radius``."""
    adjacency = pairwise_distances(points, points) <= radius
    labels = np.array([point[0] for point in points])
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, labels.max()).min(axis=1)
    ):
        labels = min_labels
    return dict(zip((point[0] for point in points), labels.tolist(), strict=True))


def silhouettes(points: list[tuple], clusters: list[int]) -> dict[int, float]:
    """Return the mean silhouette score of each cluster."""
    cluster_ids, assignments, sizes = np.unique(
        clusters, return_inverse=True, return_counts=True
    )
    is_member = assignments[:, None] == np.arange(len(cluster_ids))
    dist_sums = np.concatenate(
        [
            pairwise_distances(points[i : i + 500], points) @ is_member
            for i in range(0, len(points), 500)
        ]
    )
    intra_dist = dist_sums[is_member] / np.maximum(sizes[assignments] - 1, 1)
    inter_dist = np.where(is_member, np.inf, dist_sums / sizes).min(axis=1)
    scores = (
        (inter_dist - intra_dist)
        / np.maximum(intra_dist, inter_dist)
        * (sizes[assignments] > 1)
    )
    return dict(zip(cluster_ids.tolist(), scores @ is_member / sizes, strict=True))

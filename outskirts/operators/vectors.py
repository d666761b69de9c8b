"""Exact neighbor search and outlier detection for low-dimensional vectors stored with one column per axis."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.functions.randomness import uniform
from outskirts.operators.neighbors import SearchGrid, aggregate_by_position
from outskirts.operators.ordering import with_row_index
from outskirts.operators.skew import HotKeys, salted_join, find_oversized_keys
from outskirts.operators.vector_search import (
    CELL_RADII,
    sum_neighbor_weights,
    fit_grid,
    radius_join,
)
from outskirts.params import DEFAULT_SEED, parse_positive_int
from outskirts.workspace import materialize, materialize_with_metrics

# Vectors in a dense cell are first compared with this many sampled vectors (witnesses) per required neighbor.
# For the remaining candidates, the sample grows by a factor of WITNESS_GROWTH each round, as long as it
# stays a small fraction of the cell.
WITNESSES_PER_NEIGHBOR = 16
WITNESS_GROWTH = 8


def find_position_pairs(
    vectors: DataFrame, radius: float, axes: Sequence[str], id_col: str = "vector_id"
) -> DataFrame:
    """Return ``id_a, id_b, distance, n_pairs`` for all position pairs within ``radius``, computing each once.

    A position is identified by its lowest id, and ``n_pairs`` is the number of vector pairs that a row
    represents. A position shared by several vectors is also paired with itself.
    """
    return _self_join_positions(
        _deduplicate_positions(vectors, axes, id_col), radius, axes
    )


def find_vector_pairs(
    vectors: DataFrame, radius: float, axes: Sequence[str], id_col: str = "vector_id"
) -> DataFrame:
    """Return ``id_a, id_b, distance`` once for each pair of different vectors within ``radius``.

    Distances are computed on deduplicated positions. The position pairs are then expanded to vector pairs,
    with salting to distribute heavily duplicated positions across tasks.
    """
    positions = _deduplicate_positions(vectors, axes, id_col)
    pairs = materialize(_self_join_positions(positions, radius, axes))
    duplicates = salted_join(
        vectors.select(id_col, *axes), positions.filter("weight > 1"), axes
    )
    members = materialize(duplicates.selectExpr("id", f"{id_col} AS member"))
    is_single_pair = F.expr("n_pairs = 1 AND id_a != id_b")
    expanded = collapsed = pairs.filter(~is_single_pair).selectExpr(
        "id_a", "id_b", "distance", "id_a = id_b AS is_within"
    )
    for key in ("id_a", "id_b"):
        identity_map = collapsed.selectExpr(key, f"{key} AS member").distinct()
        id_map = (
            members.filter("id != member")
            .withColumnRenamed("id", key)
            .union(identity_map)
        )
        expanded = (
            HotKeys(id_map, [key], heavy=True)
            .join(id_map, expanded)
            .drop(key)
            .withColumnRenamed("member", key)
        )
    unique_pairs = expanded.filter("id_a < id_b OR NOT is_within")
    ordered_pairs = unique_pairs.selectExpr(
        "least(id_a, id_b)", "greatest(id_a, id_b)", "distance"
    )
    return pairs.filter(is_single_pair).drop("n_pairs").union(ordered_pairs)


def count_vector_neighbors(
    vectors: DataFrame, radius: float, axes: Sequence[str], id_col: str = "vector_id"
) -> DataFrame:
    """Return each vector's id and ``n_neighbors``, including itself. Counts are computed once per position."""
    positions = _deduplicate_positions(vectors, axes, id_col)
    counts = sum_neighbor_weights(
        positions.drop("weight"), positions.drop("id"), radius, axes, "id"
    ).join(positions, "id")
    return salted_join(vectors.select(id_col, *axes), counts.drop("id"), axes).select(
        id_col, "n_neighbors"
    )


def _deduplicate_positions(
    vectors: DataFrame, axes: Sequence[str], id_col: str
) -> DataFrame:
    return materialize(
        aggregate_by_position(vectors, id_col, axes).withColumnRenamed(id_col, "id")
    )


def _self_join_positions(
    positions: DataFrame, radius: float, axes: Sequence[str]
) -> DataFrame:
    cross_pairs = radius_join(
        positions, positions, radius, axes, condition=F.expr("id < other_id")
    )
    self_pairs = positions.filter("weight > 1").selectExpr(
        "id", "id", "0d", "weight * (weight - 1) DIV 2"
    )
    columns = [
        "id AS id_a",
        "other_id AS id_b",
        "distance",
        "weight * other_weight AS n_pairs",
    ]
    return cross_pairs.selectExpr(*columns).union(self_pairs)


def find_vector_outliers(
    vectors: DataFrame,
    radius: float,
    max_neighbors: int,
    axes: Sequence[str],
    id_col: str = "vector_id",
) -> DataFrame:
    """Return the id and ``n_neighbors`` of each vector with at most ``max_neighbors`` within ``radius``.

    A vector counts as its own neighbor. In higher dimensions, sharing a dense cell does not imply being close,
    so most inliers are instead pruned against random samples of their cell, roughly as soon as enough
    neighbors are found. The remaining candidates get exact neighbor counts.
    """
    vectors = vectors.select(id_col, *axes)
    grid = fit_grid(vectors, radius, axes)
    candidates = _prune_proven_inliers(
        vectors, grid, parse_positive_int("max_neighbors", max_neighbors), id_col
    )
    counts = sum_neighbor_weights(
        candidates,
        vectors.select(*axes, F.lit(1).alias("weight")),
        radius,
        axes,
        id_col,
        grid,
    )
    return counts.filter(F.col("n_neighbors") <= max_neighbors)


def explain_outliers_by_axis(
    vectors: DataFrame,
    radius: float,
    max_neighbors: int,
    axes: Sequence[str],
    id_col: str = "vector_id",
) -> DataFrame:
    """Return the id and ``axis, coordinate, n_peers, is_cause, typical_value`` per outlier and 1-based axis.

    Peers are the vectors within ``radius`` when that axis is ignored. If there are more than ``max_neighbors``
    peers, the axis is a cause and ``typical_value`` is their lower median along it.
    """
    # Mask the ignored axis with a cell midpoint, so it adds nothing to distances and causes no probe replication.
    midpoint = f"{float(radius) * CELL_RADII / 2!r}d"
    masked_axes = [
        f"if(axis = {index}, {midpoint}, {axis}) AS {axis}"
        for index, axis in enumerate(axes, start=1)
    ]

    def explode_by_axis(df: DataFrame, *extra_cols: str) -> DataFrame:
        exploded = df.selectExpr(
            "*", f"posexplode(array({', '.join(axes)})) AS (axis, coordinate)"
        )
        return exploded.withColumn("axis", F.col("axis") + 1).selectExpr(
            *extra_cols, "axis", "coordinate", *masked_axes
        )

    probe_keys = ["axis", *axes]
    outliers = vectors.join(
        find_vector_outliers(vectors, radius, max_neighbors, axes, id_col), id_col
    )
    outlier_axes = materialize(explode_by_axis(outliers, id_col))
    probes = materialize(
        outlier_axes.groupBy(*probe_keys).agg(F.min(id_col).alias("probe"))
    )
    targets = explode_by_axis(_deduplicate_positions(vectors, axes, id_col), "weight")
    peers = radius_join(probes, targets, radius, axes, by=["axis"])
    value_counts = materialize(
        peers.groupBy("probe", "axis", "other_coordinate").agg(
            F.sum("other_weight").alias("weight")
        )
    )
    # Compute all medians with one distributed sort to avoid skew: a single outlier may have most vectors as peers.
    ranked, _ = with_row_index(
        value_counts, ["probe", "axis", "other_coordinate"], "before", weight="weight"
    )
    totals = ranked.groupBy("probe", "axis").agg(
        F.sum("weight").alias("n_peers"),
        F.expr("min(before) + (sum(weight) - 1) DIV 2 AS middle"),
    )
    medians = salted_join(ranked, totals, ["probe", "axis"]).filter(
        "middle BETWEEN before AND before + weight - 1"
    )
    return salted_join(
        outlier_axes, probes.join(medians, ["probe", "axis"]), probe_keys
    ).selectExpr(
        id_col,
        "axis",
        "coordinate",
        "n_peers",
        f"n_peers > {max_neighbors} AS is_cause",
        f"if(n_peers > {max_neighbors}, other_coordinate, NULL) AS typical_value",
    )


def _prune_proven_inliers(
    vectors: DataFrame, grid: SearchGrid, max_neighbors: int, id_col: str
) -> DataFrame:
    """Drop vectors that have more than ``max_neighbors`` neighbors in a random sample of the dense cells."""
    sample_size = WITNESSES_PER_NEIGHBOR * (max_neighbors + 1)
    dense_cells = find_oversized_keys(
        grid.locate(vectors), grid.keys, WITNESS_GROWTH * sample_size
    )
    if dense_cells.is_empty:
        return vectors
    candidates = with_cell_counts = dense_cells.join(
        grid.locate(vectors), grid.keys, "left"
    ).drop(*grid.keys)
    max_cell_count = math.inf
    while max_cell_count > WITNESS_GROWTH * sample_size:
        dense_cell_rows = with_cell_counts.filter(
            F.col("count") > WITNESS_GROWTH * sample_size
        )
        sample = dense_cell_rows.filter(
            uniform("witness", id_col, DEFAULT_SEED) * F.col("count") < sample_size
        )
        # The candidates far outnumber the sample, so they are the side that gets salted.
        pairs = grid.pairs(sample, candidates, dense=True)
        inliers = (
            pairs.groupBy(F.col(f"other_{id_col}").alias(id_col))
            .count()
            .filter(F.col("count") > max_neighbors)
        )
        candidates, metrics = materialize_with_metrics(
            candidates.join(inliers, id_col, "left_anti"), largest=F.max("count")
        )
        max_cell_count = metrics["largest"] or 0
        sample_size *= WITNESS_GROWTH
    return candidates.drop("count")

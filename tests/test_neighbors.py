"""Tests comparing neighbor counts, outliers and grid bounds with brute-force and hand-computed results."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outskirts.functions.strips import StripIndex
from outskirts.operators import (
    ball_sizes,
    box_tree,
    grid,
    isolation,
    local_density,
    tiles,
    vector_search,
    vectors,
)
from outskirts.operators.box_tree import BoxTree
from outskirts.operators.neighbors import aggregate_by_position, radius_pairs
from outskirts.operators.outliers import exact_outliers, get_top_outliers
from outskirts.plans import grid as grid_jobs
from outskirts.plans import outliers, outliers_sql
from tests import brute_force
from tests.helpers import assert_matches_sql, make_df, collect_sorted, write_tables

POINTS = brute_force.edge_case_points()

# Points 1 and 2 have the same coordinates; pairs (3, 5) and (6, 7) are exactly 5 apart.
NINE_POINTS = [
    (1, 0.5, 0.5),
    (2, 0.5, 0.5),
    (3, 1, 1),
    (4, -0.5, 0.5),
    (5, 4, 5),
    (6, 20, 20),
    (7, 23, 24),
    (8, -30, -30),
    (9, -4, 0.5),
]


@pytest.mark.parametrize(
    ("max_neighbors", "ranked_ids", "bounds"),
    [
        (1, [8], (9, 1, 4)),
        (3, [8, 5, 6, 7], (9, 3, 2)),
        (4, [8, 5, 6, 7, 9], (9, 3, 6)),
    ],
)
def test_outlier_ranking_and_bounds_match_hand_computed_values(
    spark, max_neighbors, ranked_ids, bounds
):
    points_df = make_df(spark, NINE_POINTS)
    ranked_df = get_top_outliers(
        exact_outliers(points_df, 5, max_neighbors), 100, ["point_id"]
    )
    assert [row.point_id for row in ranked_df.collect()] == ranked_ids
    assert collect_sorted(
        grid.compute_outlier_bounds(
            grid.compute_neighborhood_counts(points_df, 5), max_neighbors
        )
    ) == [bounds]


@pytest.mark.parametrize(
    ("radius", "max_neighbors"),
    [(0.0, 5), (1e-7, 1), (3.3, 2), (25.5, 40), (1.5e9, 700)],
)
def test_exact_outliers_match_brute_force_across_radii(spark, radius, max_neighbors):
    actual_df = exact_outliers(make_df(spark, POINTS), radius, max_neighbors)
    assert collect_sorted(actual_df, "point_id", "n_neighbors") == brute_force.outliers(
        POINTS, radius, max_neighbors
    )


def test_grid_neighborhood_counts_bound_exact_neighbor_counts(spark):
    neighbor_counts = brute_force.count_neighbors(POINTS, 7.5)
    labeled = collect_sorted(
        grid.label_points(make_df(spark, POINTS), 7.5, 5), "point_id", "n3", "n7"
    )
    assert len(labeled) == len(POINTS)
    assert all(n3 <= neighbor_counts[point_id] <= n7 for point_id, n3, n7 in labeled)


def test_pair_count_is_consistent_with_neighbor_counts(spark):
    n_pairs = sum(
        row[0]
        for row in collect_sorted(radius_pairs(make_df(spark, POINTS), 10), "n_pairs")
    )
    assert len(POINTS) + 2 * n_pairs == sum(
        brute_force.count_neighbors(POINTS, 10).values()
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    steps=st.lists(
        st.tuples(st.integers(-12, 12), st.integers(-12, 12)), min_size=1, max_size=60
    ),
    unit=st.sampled_from([1e-9, 1e-6, 0.1, 1.0, 7e7]),
    origin=st.sampled_from([0.0, 0.3, -1e8]),
    reach=st.integers(0, 13),
)
def test_strip_index_is_exact_on_lattices_with_distance_ties(
    steps, unit, origin, reach
):
    points = [(0, origin + i * unit, origin + j * unit) for i, j in steps]
    is_neighbor = brute_force.pairwise_distances(points, points) <= reach * unit
    coords = np.array(points)[:, 1:].T
    weights = np.arange(1, len(points) + 1)
    strip_index = StripIndex(coords, reach * unit)
    assert np.array_equal(
        strip_index.weight_within(coords, weights), is_neighbor @ weights
    )
    assert (
        sorted(np.hstack(list(strip_index.pairs(coords))).T.tolist())
        == np.argwhere(is_neighbor).tolist()
    )


@pytest.mark.parametrize(("max_cell_positions", "block_level"), [(0, 1), (4, 3)])
def test_neighbor_counts_are_exact_in_dense_cells(
    spark, monkeypatch, max_cell_positions, block_level
):
    monkeypatch.setattr(ball_sizes, "MAX_CELL_POSITIONS", max_cell_positions)
    monkeypatch.setattr(ball_sizes, "PROBES_PER_TILE", 50)
    monkeypatch.setattr(ball_sizes, "PROBES_PER_BLOCK", 50)
    monkeypatch.setattr(box_tree, "BLOCK_LEVEL", block_level)
    counts_df = ball_sizes.with_exact_neighbor_counts(make_df(spark, POINTS), 30)
    assert dict(
        collect_sorted(counts_df, "point_id", "n_neighbors")
    ) == brute_force.count_neighbors(POINTS, 30)


def test_counts_neighbors_of_query_points_across_tiles_and_dense_cells(
    spark, monkeypatch
):
    monkeypatch.setattr(ball_sizes, "MAX_CELL_POSITIONS", 8)
    query_points = brute_force.edge_case_points(seed=2)
    counts_df = ball_sizes.NeighborCounter(make_df(spark, POINTS), 20).count_around(
        make_df(spark, query_points)
    )
    expected_counts = (brute_force.pairwise_distances(query_points, POINTS) <= 20).sum(
        axis=1
    )
    assert collect_sorted(counts_df) == sorted(
        {
            (x, y, count)
            for (_, x, y), count in zip(query_points, expected_counts, strict=True)
        }
    )


@pytest.mark.parametrize(
    ("radius", "tolerance"),
    [(100, 0.1), (8, 0.02), (40, 1.0), (9e-5, 0.1), (1e-12, 0.1)],
)
def test_approx_neighbor_counts_are_within_tolerance(
    spark, tmp_path, radius, tolerance
):
    points = POINTS + [
        (10**6 + i, x * radius / 9, y * radius / 9)
        for i, (_, x, y) in enumerate(NINE_POINTS * 2)
    ]
    lower_bounds, upper_bounds = (
        brute_force.count_neighbors(points, radius * (1 + sign * tolerance))
        for sign in (-1, 1)
    )
    data_dir = write_tables(tmp_path, planar_points=points)
    estimates = collect_sorted(
        grid_jobs.approx_ball_sizes(spark, data_dir, radius, tolerance)
    )
    assert all(
        lower_bounds[point_id] <= estimate <= upper_bounds[point_id]
        for point_id, estimate in estimates
    )
    position_estimates = {
        (*point[1:], estimate)
        for point, (_, estimate) in zip(points, estimates, strict=True)
    }
    assert len(position_estimates) == len({point[1:] for point in points})


def test_dense_tiles_are_split_before_counting_neighbors(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_TILE_ROWS", 500)
    max_group_sizes = []
    original_count_in_groups = ball_sizes._count_in_groups

    def count_in_groups_spy(df, keys, radius):
        max_group_sizes.append(
            df.groupBy(*keys).count().groupBy().max("count").first()[0]
        )
        return original_count_in_groups(df, keys, radius)

    monkeypatch.setattr(ball_sizes, "_count_in_groups", count_in_groups_spy)
    rng = random.Random(6)
    points = [
        (point_id, float(rng.randint(-20, 660)), float(rng.randint(-20, 660)))
        for point_id in range(6_000)
    ]
    indexed_points = points[:5_000]
    query_points = points[5_000:]
    counter = ball_sizes.NeighborCounter(
        make_df(spark, indexed_points), 10, stored=True
    )
    for probes, counts_df in (
        (indexed_points, counter.own_counts()),
        (query_points, counter.count_around(make_df(spark, query_points))),
    ):
        expected_counts = (
            brute_force.pairwise_distances(probes, indexed_points) <= 10
        ).sum(axis=1)
        assert collect_sorted(counts_df) == sorted(
            {
                (x, y, count)
                for (_, x, y), count in zip(probes, expected_counts, strict=True)
            }
        )
    assert max(max_group_sizes) <= 500


def test_local_outlier_factors_across_many_small_blocks(spark, table_dirs, monkeypatch):
    monkeypatch.setattr(box_tree, "BLOCK_LEVEL", 1)
    monkeypatch.setattr(local_density, "VISITORS_PER_BLOCK", 20)
    monkeypatch.setattr(local_density, "TABLE_PAIRS", 50)
    actual = outliers.local_outlier_factors(spark, table_dirs["awkward"]).toArrow()
    assert_matches_sql(
        actual,
        outliers_sql.LOCAL_OUTLIER_FACTORS,
        table_dirs["awkward"],
        ["outlier_factor"],
    )
    assert {
        row[3:]
        for row in collect_sorted(
            local_density.local_outlier_factors(make_df(spark, NINE_POINTS), 8)
        )
    } == {(None, None)}


def test_local_outlier_factors_do_not_materialize_one_row_per_neighbor(
    spark, tmp_path, monkeypatch
):
    row_counts = []
    original_materialize = local_density.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(local_density, "materialize", materialize_spy)
    # Integer coordinates produce many distance ties, including across block boundaries.
    grid_indices = random.Random(8).sample(range(150**2), 10_000)
    points = [
        (point_id, grid_index // 150 - 70.0, grid_index % 150 - 70.0)
        for point_id, grid_index in enumerate(grid_indices)
    ]
    data_dir = write_tables(tmp_path, planar_points=points)
    actual = outliers.local_outlier_factors(spark, data_dir).toArrow()
    assert_matches_sql(
        actual, outliers_sql.LOCAL_OUTLIER_FACTORS, data_dir, ["outlier_factor"]
    )
    assert sum(row_counts) < 3 * len(points)


@pytest.mark.parametrize("reach", [0.0, 1.0, 10.0, float("inf")])
def test_boundary_candidates_include_all_points_with_cross_block_neighbors(
    spark, monkeypatch, reach
):
    monkeypatch.setattr(box_tree, "BLOCK_LEVEL", 1)
    tree = BoxTree(aggregate_by_position(make_df(spark, POINTS)), "point_id")
    members = collect_sorted(tree.members, "point_id", "x", "y", "block")
    positions = [row[:3] for row in members]
    blocks = np.array([row[3] for row in members])
    boundary_mask = (
        (brute_force.pairwise_distances(positions, positions) <= reach)
        & (blocks[:, None] != blocks)
    ).any(axis=1)
    actual_df = tree.reaching_out(
        tree.members.selectExpr("*", f"double('{reach}') AS reach"), "reach"
    )
    assert set(collect_sorted(actual_df, "point_id")) >= {
        row[:1]
        for row, is_boundary in zip(members, boundary_mask, strict=True)
        if is_boundary
    }


@pytest.mark.parametrize(("k", "max_broadcast"), [(1, 10**6), (6, 0), (300, 10**6)])
def test_box_tree_finds_kth_nearest_neighbor_at_any_distance(
    spark, monkeypatch, k, max_broadcast
):
    monkeypatch.setattr(box_tree, "MAX_BROADCAST_ENTRIES", max_broadcast)
    points_df = make_df(spark, POINTS)
    actual_df = BoxTree(aggregate_by_position(points_df), "point_id").kth_nearest(
        points_df, k
    )
    expected = np.sort(brute_force.pairwise_distances(POINTS, POINTS), axis=1)[:, k - 1]
    assert [
        distance for _, distance in collect_sorted(actual_df, "point_id", "distance")
    ] == expected.tolist()


def test_isolation_ranking_is_padded_with_zero_k_distance_points(spark):
    points_df = make_df(
        spark, [(point_id, 1.0, 1.0) for point_id in range(7)] + [(9, 4.0, 5.0)]
    )
    ranked_df = isolation.find_most_isolated(points_df, 5, 3)
    assert collect_sorted(ranked_df, "place", "point_id", "reach") == [
        (1, 9, 5),
        (2, 0, 0),
        (3, 1, 0),
    ]
    assert (
        collect_sorted(
            isolation.find_most_isolated(points_df.filter("point_id < 5"), 5, 3)
        )
        == []
    )


def test_iterative_pruning_limits_k_distance_candidates(spark, monkeypatch):
    monkeypatch.setattr(isolation, "PILOT_POINTS", 20)
    monkeypatch.setattr(isolation, "SURPLUS", 1)
    k_distances = np.sort(brute_force.pairwise_distances(POINTS, POINTS), axis=1)[:, 5]
    actual = [
        row[0]
        for row in collect_sorted(
            isolation.find_largest_k_distances(
                make_df(spark, POINTS), len(POINTS), 5, 3
            ),
            "reach",
        )
    ]
    assert 3 <= len(actual) <= 20
    assert actual == sorted(k_distances)[-len(actual) :]


def test_radius_for_outlier_percent_is_unaffected_by_biased_pilot_estimate(
    spark, monkeypatch
):
    monkeypatch.setattr(isolation, "PILOT_POINTS", 1)
    monkeypatch.setattr(isolation, "uniform_sample", lambda points, *_, **__: points)
    k_distances = np.sort(brute_force.pairwise_distances(POINTS, POINTS), axis=1)[:, 5]
    radius = next(
        candidate
        for candidate in range(1, 10**4)
        if (k_distances > candidate).sum() <= len(POINTS) // 20
    )
    actual_df = isolation.find_radius_for_outlier_percent(
        make_df(spark, POINTS), 5, percent=5
    )
    assert collect_sorted(actual_df) == [
        (len(POINTS), radius, (k_distances > radius).sum())
    ]


def test_vector_outliers_match_brute_force_in_dense_cell(spark, monkeypatch):
    monkeypatch.setattr(vectors, "WITNESS_GROWTH", 2)
    rng = random.Random(3)
    rows = [
        (vector_id, *(rng.gauss(3, 0.8) for _ in range(3))) for vector_id in range(500)
    ] + [(-1, 3.0, 3.0, 100.0)]
    vectors_df = make_df(spark, rows, "vector_id bigint, a double, b double, c double")
    actual_df = vectors.find_vector_outliers(vectors_df, 1, 3, ["a", "b", "c"])
    assert collect_sorted(actual_df) == brute_force.outliers(rows, 1, 3)


def test_vector_pairs_in_one_dimension(spark):
    vectors_df = make_df(
        spark, [(1, -0.5), (2, 0.5), (3, 0.5), (4, 1.75)], "vector_id bigint, t double"
    )
    assert collect_sorted(vectors.find_vector_pairs(vectors_df, 1, ["t"])) == [
        (1, 2, 1.0),
        (1, 3, 1.0),
        (2, 3, 0.0),
    ]


def make_vector_cloud(spark, n_vectors):
    """Generate widely spread 8-dimensional Gaussian vectors, plus a tight cluster and duplicate zero vectors."""
    rng = np.random.default_rng(7)
    coord_cols = list("abcdefgh")
    coords = np.concatenate(
        [
            rng.normal(0, 2, (n_vectors, 8)),
            rng.normal(1, 0.01, (60, 8)),
            np.zeros((40, 8)),
        ]
    )
    rows = [(vector_id, *vector) for vector_id, vector in enumerate(coords.tolist())]
    return (
        rows,
        make_df(
            spark,
            rows,
            "vector_id bigint, "
            + ", ".join(f"{column} double" for column in coord_cols),
        ),
        coord_cols,
    )


def test_vector_joins_are_exact_when_cells_are_split(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "MAX_CELL_TARGETS", 30)
    rows, vectors_df, coord_cols = make_vector_cloud(spark, 1_500)
    distance_matrix = brute_force.pairwise_distances(rows, rows)
    expected_pairs = [
        (a, b, distance_matrix[a, b])
        for a, b in np.argwhere(distance_matrix <= 3)
        if a < b
    ]
    assert (
        collect_sorted(vectors.find_vector_pairs(vectors_df, 3, coord_cols))
        == expected_pairs
    )
    assert dict(
        collect_sorted(vectors.count_vector_neighbors(vectors_df, 3, coord_cols))
    ) == brute_force.count_neighbors(rows, 3)
    assert collect_sorted(
        vectors.find_vector_outliers(vectors_df, 3, 5, coord_cols)
    ) == brute_force.outliers(rows, 3, 5)


def test_search_cells_produce_far_fewer_candidates_than_cross_join(spark):
    rows, vectors_df, coord_cols = make_vector_cloud(spark, 40_000)
    cells = vector_search.assign_search_cells(
        vector_search.fit_grid(vectors_df, 1.5, coord_cols),
        vectors_df,
        vectors_df,
        1.5,
        coord_cols,
    )
    cell_counts = [
        df.groupBy("_cell").count().toDF("_cell", count_col)
        for df, count_col in zip(cells, "pt", strict=False)
    ]
    assert (
        cell_counts[0].join(cell_counts[1], "_cell").selectExpr("sum(p * t)").first()[0]
        < len(rows) ** 2 / 10
    )

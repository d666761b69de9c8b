"""Tests for farthest-first traversal, center assignment and clustering methods with no single expected output."""

import random
from collections import Counter

import numpy as np
import pytest

from outskirts.operators import (
    assignment,
    kcenter,
    packing,
    robust_kcenter,
    silhouettes,
    traversal,
)
from outskirts.operators.novelty import NoveltyModel
from outskirts.plans import clustering, clustering_sql
from outskirts.sources.tables import load_points
from tests import brute_force
from tests.helpers import (
    assert_matches_sql,
    make_df,
    is_within_sampling_error,
    collect_sorted,
    write_tables,
)

POINTS = brute_force.edge_case_points()
CENTER_COLUMNS = ("center_rank", "point_id", "radius", "weight")


def random_points(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (point_id, float(rng.randrange(30)), float(rng.randrange(30)))
        for point_id in range(count)
    ]


def test_traversal_breaks_ties_and_stops_early(spark):
    points_df = make_df(
        spark, [(1, 0, 0), (2, 1, 0), (3, 10, 0), (4, 11, 0), (5, 5, 12), (6, 0, 0)]
    )
    expected = [(1, 1, 13, 2), (2, 5, 11, 1), (3, 4, 1, 1), (4, 2, 1, 1), (5, 3, 0, 1)]
    assert collect_sorted(traversal.traverse(points_df, 9), *CENTER_COLUMNS) == expected
    assert collect_sorted(
        traversal.traverse(points_df, 3, start_id=3), "center_rank", "point_id"
    ) == [(1, 3), (2, 5), (3, 1)]


def test_traversal_across_partitions_matches_brute_force(spark):
    points = random_points(1_500, seed=1)
    centers_df = traversal.traverse(make_df(spark, points).repartition(7), 24)
    assert collect_sorted(
        centers_df, *CENTER_COLUMNS
    ) == brute_force.farthest_first_traversal(points, 24)


@pytest.mark.parametrize("max_shared_values", [400, 10])
def test_traversal_matches_brute_force_for_small_and_large_groups(
    spark, monkeypatch, max_shared_values
):
    monkeypatch.setattr(traversal, "MAX_TASK_ROWS", 100)
    monkeypatch.setattr(traversal, "MAX_SHARED_VALUES", max_shared_values)
    groups = {
        "a": POINTS[:300],
        "b": POINTS[300:500],
        "c": POINTS[500:700],
        "small": POINTS[700:],
    }
    rows = [(name, *point) for name, points in groups.items() for point in points]
    centers_df = traversal.traverse_groups(
        make_df(spark, rows, "name string, point_id bigint, x double, y double"),
        6,
        "name",
    )
    expected = [
        (name, *center)
        for name, points in groups.items()
        for center in brute_force.farthest_first_traversal(points, 6)
    ]
    assert collect_sorted(centers_df, "name", *CENTER_COLUMNS) == expected


def test_packing_preserves_rows_when_buffer_flushes_early(spark, monkeypatch, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    monkeypatch.setattr(packing, "HELD_VALUES", 300)
    df = spark.range(2_000).selectExpr(
        "string(id * id % 11) AS name", f"{2**63 - 1} - id AS id", "id / 7 AS x"
    )
    packed_df = packing.pack_rows(df, by="name")
    assert 3 * 6 < packed_df.count() < 200
    assert collect_sorted(
        packed_df.mapInPandas(packing.unpack, df.schema)
    ) == collect_sorted(df)


@pytest.mark.parametrize(
    "job", ["nearest_center", "kcenter_radius", "kcenter_novelty_model"]
)
def test_job_matches_sql_when_centers_exceed_broadcast_limit(
    spark, table_dirs, monkeypatch, job
):
    monkeypatch.setattr(assignment, "MAX_BROADCAST_VALUES", 2)
    monkeypatch.setattr(assignment, "SETS_PER_SCAN", 2)
    actual_df = getattr(clustering, job)(spark, table_dirs["awkward"])
    assert_matches_sql(
        actual_df.toArrow(), getattr(clustering_sql, job.upper()), table_dirs["awkward"]
    )


@pytest.mark.parametrize("n_dims", [1, 2, 8])
def test_pruned_nearest_center_search_matches_brute_force(n_dims):
    rng = np.random.default_rng(n_dims)
    points, centers = (
        rng.integers(-9, 9, (count, 1 + n_dims)) * 0.1 for count in (3_000, 400)
    )
    distance_matrix = brute_force.pairwise_distances(points, centers)
    center_indices, distances = assignment.find_nearest_centers(
        points[:, 1:].T, centers[:, 1:].T
    )
    assert np.array_equal(center_indices, distance_matrix.argmin(axis=1))
    assert np.array_equal(distances, distance_matrix.min(axis=1))


@pytest.mark.parametrize(("n_groups", "factor"), [(1, 2), (4, 4), (100, 4)])
def test_two_stage_radius_is_within_approximation_factor(spark, n_groups, factor):
    points = random_points(28, seed=n_groups)
    centers_df = kcenter.select_two_stage_centers(
        make_df(spark, points), 3, n_groups, seed=1
    )
    radius = assignment.compute_covering_radius(make_df(spark, points), centers_df)
    assert radius == brute_force.radius(
        points, collect_sorted(centers_df, "point_id", "x", "y")
    )
    assert radius <= factor * brute_force.optimal_radius(points, 3)


def test_random_groups_are_balanced_and_deterministic_for_evenly_spaced_ids(spark):
    points_df = spark.range(20_000).selectExpr("id * 64 AS point_id")
    assignments = collect_sorted(kcenter.with_random_groups(points_df, 64))
    group_sizes = Counter(group for _, group in assignments)
    assert all(
        is_within_sampling_error(group_sizes[group], 20_000 / 64) for group in range(64)
    )
    assert (
        collect_sorted(kcenter.with_random_groups(points_df.repartition(5), 64))
        == assignments
    )


@pytest.mark.parametrize(("radius", "unit"), [(10, 1), (9e-5, 9e-6), (1e-9, 1e-10)])
def test_radius_cover_separates_centers_and_assigns_all_points_to_nearest_center(
    spark, tmp_path, radius, unit
):
    points = [(point_id, x * unit, y * unit) for point_id, x, y in POINTS] + [
        (10**6, 1e9, -1e9)
    ]
    actual = collect_sorted(
        clustering.radius_cover(
            spark, write_tables(tmp_path, planar_points=points), radius
        )
    )
    centers = [
        point for point, row in zip(points, actual, strict=True) if row[0] == row[1]
    ]
    assert (brute_force.pairwise_distances(centers, centers) <= radius).sum() == len(
        centers
    )
    distance_matrix = brute_force.pairwise_distances(points, centers)
    assert [row[1:] for row in actual] == [
        (centers[row.argmin()][0], row.min()) for row in distance_matrix
    ]
    assert distance_matrix.min(axis=1).max() <= radius


@pytest.mark.parametrize("seed", [1, 2])
def test_robust_kcenter_radius_is_within_twice_optimal(spark, seed):
    points = random_points(40, seed) + [
        (100, 900.0, 0.0),
        (101, 0.0, -700.0),
        (102, 1e9, 1e9),
    ]
    points_df = make_df(spark, points)
    report_df = robust_kcenter.split_centers_and_outliers(
        points_df, robust_kcenter.select_centers_with_outliers(points_df, 3, 3), 3
    )
    rows = collect_sorted(
        report_df, "role", "point_id", "x", "y", "n_points", "distance", "radius"
    )
    centers = [row for row in rows if row[0] == "center"]
    assert [row[1] for row in rows if row[0] == "outlier"] == [100, 101, 102]
    assert sum(row[4] for row in rows) == len(points)
    radius = max(row[5] for row in centers)
    assert {row[6] for row in rows} == {radius}
    assert radius == brute_force.radius(points, [row[1:4] for row in centers], z=3)
    assert radius <= 2 * brute_force.optimal_radius(points, 3, z=3)


def test_robust_kcenter_excludes_thousands_of_outliers(spark):
    rng = random.Random(4)
    true_centers = [(0, 1_000.0 * i, 0.0) for i in range(4)]
    points = [
        (i, true_centers[i % 4][1] + rng.uniform(-9, 9), rng.uniform(-9, 9))
        for i in range(24_000)
    ]
    points += [
        (-i, rng.uniform(-1e5, 1e5), rng.uniform(1e3, 1e5)) for i in range(1, 5_001)
    ]
    points_df = make_df(spark, points)
    centers = robust_kcenter.select_centers_with_outliers(points_df, 4, 5_000)
    report_df = robust_kcenter.split_centers_and_outliers(points_df, centers, 5_000)
    rows = collect_sorted(report_df, "role", "place", "point_id", "radius")
    assert [row[1] for row in rows] == [*range(1, 5), *range(1, 5_001)]
    assert all(row[2] < 0 for row in rows[4:])
    assert rows[0][3] <= 1.5 * brute_force.radius(points, true_centers, z=5_000)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_silhouettes_match_brute_force_within_tolerance(spark, table_dirs, tables):
    points = collect_sorted(load_points(spark, table_dirs[tables]))
    centers = collect_sorted(clustering.kcenter_centers(spark, table_dirs[tables]))
    labels = (
        brute_force.pairwise_distances(
            points, [center[1:] for center in centers]
        ).argmin(axis=1)
        + 1
    ).tolist()
    exact_scores = brute_force.silhouettes(points, labels)
    expected = [
        (
            *center[:2],
            labels.count(center[0]),
            pytest.approx(exact_scores[center[0]], abs=0.003),
        )
        for center in centers
    ]
    assert (
        collect_sorted(clustering.cluster_silhouettes(spark, table_dirs[tables]))
        == expected
    )


def test_single_outlier_lowers_silhouette_of_tight_cluster(spark, table_dirs):
    rng = random.Random(5)
    rows = [
        (i % 2, i % 2 * 300 + rng.gauss(0, 9), rng.gauss(0, 9)) for i in range(6_000)
    ]
    rows += [(0, -5e5, 0.0), (2, 0.0, 1e9)]
    members_df = make_df(spark, rows, "cluster int, x double, y double")
    actual = dict(
        collect_sorted(
            silhouettes.compute_cluster_silhouettes(members_df, "cluster"),
            "cluster",
            "silhouette",
        )
    )
    assert actual == pytest.approx(
        brute_force.silhouettes(rows, [row[0] for row in rows]), abs=0.003
    )
    assert actual[0] < 0.5 < actual[1] and actual[2] == 0
    assert collect_sorted(
        silhouettes.compute_cluster_silhouettes(
            members_df.where("cluster = 1"), "cluster"
        )
    ) == [(1, 3_000, 0)]
    assert (
        collect_sorted(clustering.cluster_silhouettes(spark, table_dirs["empty"])) == []
    )


@pytest.mark.parametrize("n_points", [0, 1, 3])
def test_all_points_are_centers_when_fewer_than_k(spark, tmp_path, n_points):
    data_dir = write_tables(
        tmp_path,
        planar_points=[
            (point_id, float(point_id), 0.0) for point_id in range(n_points)
        ],
    )
    actual = collect_sorted(
        clustering.kcenter_with_outliers(spark, data_dir), "role", "point_id", "radius"
    )
    assert actual == [("center", point_id, 0) for point_id in range(n_points)]


def test_robust_kcenter_has_smaller_radius_than_kcenter_with_outliers_dropped(
    spark, table_dirs
):
    robust_centers_df = clustering.kcenter_with_outliers(
        spark, table_dirs["sample"]
    ).where("role = 'center'")
    baseline_centers = collect_sorted(
        clustering.kcenter_centers(spark, table_dirs["sample"]), "point_id", "x", "y"
    )
    points = collect_sorted(
        clustering.assign_groups(spark, table_dirs["sample"]), "point_id", "x", "y"
    )
    assert (
        max(collect_sorted(robust_centers_df, "distance"))[0]
        < brute_force.radius(points, baseline_centers, z=100) / 2
    )


def test_saved_novelty_model_scores_without_training_data(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        NoveltyModel.load(spark, str(tmp_path))
    NoveltyModel.fit(make_df(spark, [(1, 0, 0), (2, 3, 4), (3, 100, 0)]), 2, 2).save(
        str(tmp_path)
    )
    scored_df = NoveltyModel.load(spark, str(tmp_path)).score(
        make_df(spark, [(7, 0, -5), (8, 0, 6), (9, 101, 0)])
    )
    expected = [(7, 1, 5, False), (8, 1, 5, True), (9, 2, 0, True)]
    assert (
        collect_sorted(scored_df, "point_id", "center_rank", "radius", "is_novel")
        == expected
    )

"""Tests for density clustering, outlier groups and peeling that force the code paths normally used only for large inputs."""

import random
from collections import Counter

import pytest

from outskirts.operators import components, density, peeling, tiles
from outskirts.plans import outliers, outliers_sql
from tests import brute_force
from tests.helpers import assert_matches_sql, make_df, collect_sorted


@pytest.mark.parametrize("max_cell_positions", [2, 1_000])
def test_clusters_match_sql_across_tiles_and_dense_cells(
    spark, table_dirs, monkeypatch, max_cell_positions
):
    monkeypatch.setattr(density, "TILE_BITS", 2)
    monkeypatch.setattr(density, "MAX_CELL_POSITIONS", max_cell_positions)
    actual_df = outliers.density_clusters(spark, table_dirs["awkward"])
    assert_matches_sql(
        actual_df.toArrow(), outliers_sql.DENSITY_CLUSTERS, table_dirs["awkward"]
    )


def test_dense_tiles_are_split_before_linking_cells(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_TILE_ROWS", 400)
    original_link_cells = density._link_cells

    def link_cells_with_size_check(tile, radius):
        if len(tile) > 400:
            raise MemoryError(f"{len(tile)} rows in one group")
        return original_link_cells(tile, radius)

    monkeypatch.setattr(density, "_link_cells", link_cells_with_size_check)
    rng = random.Random(6)
    points = [
        (point_id, rng.uniform(-9, 460), rng.uniform(-9, 460))
        for point_id in range(2_500)
    ]
    core_df = density.cluster_by_density(make_df(spark, points), 10, 1).filter(
        "kind = 'core'"
    )
    component_ids = brute_force.connected_components(points, 10)
    isolated_points = dict(brute_force.outliers(points, 10, 1))
    assert collect_sorted(core_df, "point_id", "cluster_id") == [
        row for row in component_ids.items() if row[0] not in isolated_points
    ]


@pytest.mark.parametrize("radius", [9e-5, 2.6e-6, 1e-15])
def test_clusters_and_outlier_groups_match_brute_force_at_tiny_radii(spark, radius):
    rng = random.Random(7)
    points = [
        (point_id, rng.uniform(-9, 9) * radius, rng.uniform(-9, 9) * radius)
        for point_id in range(400)
    ]
    points += [(400, 1e9, 0.0), (401, 1e9, radius), (402, -1e9, 0.0), (403, 9e8, 0.0)]
    component_ids = brute_force.connected_components(points, radius)
    isolated_points = dict(brute_force.outliers(points, radius, 1))
    clusters = collect_sorted(
        density.cluster_by_density(make_df(spark, points), radius, 1),
        "point_id",
        "cluster_id",
    )
    assert clusters == [
        (point_id, None if point_id in isolated_points else label)
        for point_id, label in component_ids.items()
    ]
    groups = collect_sorted(
        density.find_outlier_groups(make_df(spark, points), radius),
        "group_id",
        "n_points",
    )
    assert dict(groups) == Counter(component_ids.values())


def test_peeling_matches_sql_across_tiles_and_shuffles(spark, table_dirs, monkeypatch):
    monkeypatch.setattr(peeling, "TILE_RADII", 8)
    monkeypatch.setattr(peeling, "PEELS_PER_SHUFFLE", 9)
    actual = outliers.peel_outliers(spark, table_dirs["awkward"]).toArrow()
    assert max(actual["peel_round"].to_pylist()) > 3 * 9
    assert_matches_sql(actual, outliers_sql.PEEL_OUTLIERS, table_dirs["awkward"])


def test_outlier_chain_across_tiles_forms_one_group(spark):
    chain = [(5_000 - step, 10.0 * step, 0.0) for step in range(2_000)] + [
        (1, 0.0, 10.5)
    ]
    groups_df = density.find_outlier_groups(make_df(spark, chain), 10)
    assert collect_sorted(groups_df) == [
        (1, 1, 0, 0, 10.5, 10.5),
        (3_001, 2_000, 0, 19_990, 0, 0),
    ]


def test_components_merge_by_contraction_when_edges_exceed_task_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "MAX_TASK_EDGES", 60)
    component_ids = random.Random(5).sample(range(-1_000, 1_000), 200)
    chain = component_ids[:120]
    star = component_ids[120:199]
    isolated_id = component_ids[199]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], leaf) for leaf in star[1:]),
    ]
    memberships = [
        (node, component_id) for node, edge in enumerate(edges) for component_id in edge
    ] + [(-1, isolated_id)]
    merged_df = components.merge_local_components(
        make_df(spark, memberships, "cell bigint, piece bigint"), ["cell"]
    )
    expected = [(-1, isolated_id)] + [
        (node, min(chain if src in chain else star))
        for node, (src, _) in enumerate(edges)
    ]
    assert collect_sorted(merged_df) == expected

"""Tests comparing approximate embedding isolation scores with exact scores."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from outskirts.operators import embeddings
from outskirts.plans.vectors import embedding_isolation_scores
from tests import brute_force
from tests.helpers import connect_duckdb, collect_sorted, write_tables

VALID_EMBEDDINGS_SQL = """SELECT vec_id, embedding FROM embeddings
    WHERE len(embedding) = 64 AND len([value FOR value IN embedding IF isfinite(value)]) = 64"""


def assert_accurate(spark, data_dir):
    vectors = sorted(
        (vec_id, *values)
        for vec_id, values in connect_duckdb(data_dir)
        .sql(VALID_EMBEDDINGS_SQL)
        .fetchall()
    )
    expected_ids = [vector[0] for vector in vectors]
    distance_matrix = brute_force.pairwise_distances(vectors, vectors)
    exact_scores = np.sort(distance_matrix, axis=1)[:, 3]
    actual = collect_sorted(embedding_isolation_scores(spark, data_dir))
    vec_ids, neighbor_ids, scores = map(np.array, zip(*actual, strict=True))
    assert vec_ids.tolist() == expected_ids
    assert (neighbor_ids != vec_ids).all()
    assert np.array_equal(
        scores,
        distance_matrix[
            np.arange(len(expected_ids)), np.searchsorted(expected_ids, neighbor_ids)
        ],
    )
    assert (scores >= exact_scores).all()
    assert (scores <= 1.05 * exact_scores).mean() >= 0.9


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_scores_are_accurate_on_sample_and_edge_case_tables(spark, table_dirs, tables):
    assert_accurate(spark, table_dirs[tables])


def test_scores_are_accurate_when_tight_cluster_spans_many_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("outskirts.operators.embeddings.FIRST_BLOCK_ROWS", 16)
    rng = np.random.default_rng(0)
    tight_cluster = (
        50 + rng.standard_normal((900, 6)) @ rng.standard_normal((6, 64)) / 100
    )
    vectors = np.concatenate([tight_cluster, rng.standard_normal((600, 64))])
    assert_accurate(
        spark, write_tables(tmp_path, embeddings=enumerate(vectors.tolist()))
    )


def test_index_fallback_is_accurate_for_unclustered_vectors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(embeddings, "FIRST_BLOCK_ROWS", 12)
    monkeypatch.setattr(embeddings, "SWEEP_PROGRESS", 0.0)
    monkeypatch.setattr(embeddings, "GROUP_ROWS", 40)
    vectors = np.random.default_rng(1).standard_normal((3_000, 64))
    vectors[:300] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert_accurate(
        spark, write_tables(tmp_path, embeddings=enumerate(vectors.tolist()))
    )


def test_search_at_max_block_size_is_exact_with_bounded_memory():
    vectors = np.random.default_rng(2).standard_normal((embeddings.MAX_BLOCK_ROWS, 64))
    block_pdf = pd.DataFrame(
        {"vec_id": np.arange(len(vectors)), "coords": list(vectors)}
    )
    tracemalloc.start()
    try:
        actual_pdf = embeddings._find_nearest_in_block(block_pdf, block_pdf, 3)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 10 * vectors.nbytes
    assert len(actual_pdf) == 3 * len(vectors)
    for vec_id in range(0, len(vectors), 63):
        distances = np.linalg.norm(vectors - vectors[vec_id], axis=1)
        neighbors_pdf = actual_pdf[actual_pdf["vec_id"] == vec_id].sort_values(
            "distance"
        )
        assert (
            neighbors_pdf["neighbor_id"].tolist() == np.argsort(distances)[1:4].tolist()
        )
        assert neighbors_pdf["distance"].tolist() == pytest.approx(
            np.sort(distances)[1:4], rel=1e-12
        )


@pytest.mark.parametrize(
    ("count", "expected"), [(3, [None] * 3), (4, [24.0, 16.0, 16.0, 24.0])]
)
def test_scores_require_at_least_four_vectors(spark, tmp_path, count, expected):
    data_dir = write_tables(
        tmp_path, embeddings=[(vec_id, [float(vec_id)] * 64) for vec_id in range(count)]
    )
    assert [
        row[2] for row in collect_sorted(embedding_isolation_scores(spark, data_dir))
    ] == expected

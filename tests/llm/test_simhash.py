import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from outskirts.llm import bit_slices, simhash
from outskirts.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicates,
)
from outskirts.operators import components
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_long_text,
    lower_ascii,
    generate_text,
)


def reference_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    fingerprint = sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )
    return fingerprint - (fingerprint >> 63 << 64)


def connected_component_ids(ids, adjacency):
    while not np.array_equal(
        ids, min_ids := np.where(adjacency, ids, ids[:, None]).min(axis=1)
    ):
        ids = min_ids
    return ids


def reference_components(fingerprint_rows):
    """Return ``doc_id, fingerprint, component_id`` rows using brute-force pairwise comparison."""
    ids, fingerprints = np.array(fingerprint_rows, np.int64).T
    ids = connected_component_ids(
        ids,
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64)) <= 4,
    )
    return sorted(
        (*row, component_id)
        for row, component_id in zip(fingerprint_rows, ids.tolist(), strict=True)
    )


def flip_random_bits(rng, value, n_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


@pytest.fixture(scope="module")
def printed():
    """Return fingerprint rows: a dense cluster, a long chain, pairs at and above the Hamming threshold, and duplicates."""
    rng = random.Random(6)
    center = rng.getrandbits(64)
    fingerprints = [
        flip_random_bits(rng, center, rng.randint(0, 7)) for _ in range(500)
    ] + [0, 0, 15, 2**63, 2**64 - 1]
    for _ in range(80):
        fingerprints.append(flip_random_bits(rng, fingerprints[-1], 4))
    for i in range(200):
        fingerprints += [
            base := rng.getrandbits(64),
            flip_random_bits(rng, base, 4 + i % 2),
        ]
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return list(zip(rng.sample(range(10**6), len(signed)), signed, strict=True))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 30, 63])
def test_bit_sliced_comparison_matches_popcount(printed, radius):
    fingerprints = np.array([fingerprint for _, fingerprint in printed[:960]]).view(
        np.uint64
    )
    probe, block = np.divmod(np.arange(960 * 15), 15)
    lane_masks = np.full(len(probe), bit_slices.ALL_LANES)
    match_indices, match_masks = bit_slices.match_within_radius(
        bit_slices.to_bit_planes(fingerprints),
        fingerprints[probe],
        block,
        lane_masks,
        radius,
    )
    expected = np.packbits(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius,
        bitorder="little",
    ).view(np.uint64)
    assert np.array_equal(match_indices, np.flatnonzero(expected))
    assert np.array_equal(match_masks, expected[match_indices])


@pytest.mark.parametrize("radius", [0, 2, 4, 7, 20])
def test_skipping_connected_lanes_preserves_components(printed, radius, monkeypatch):
    monkeypatch.setattr(bit_slices, "BATCH", 100)
    fingerprints = np.array([fingerprint for _, fingerprint in printed]).view(np.uint64)
    low, high = np.random.default_rng(radius).integers(
        len(fingerprints) + 1, size=(2, len(fingerprints))
    )
    indices = np.arange(len(fingerprints))
    adjacency = (low[:, None] <= indices) & (indices < high[:, None])
    adjacency &= np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    assert np.array_equal(
        bit_slices.find_hamming_components(fingerprints, low, high, radius),
        connected_component_ids(indices, adjacency | adjacency.T),
    )


@pytest.mark.parametrize("as_if_large", [False, True])
def test_clustering_matches_brute_force(spark, printed, monkeypatch, as_if_large):
    if as_if_large:
        monkeypatch.setattr(simhash, "BUCKET_ROWS", 0.01)
        monkeypatch.setattr(simhash, "CROWD_ROWS", 10)
        monkeypatch.setattr(simhash, "SLICE_ROWS", 40)
        monkeypatch.setattr(components, "MAX_TASK_EDGES", 200)
    clusters_df = cluster_fingerprints(
        make_df(spark, printed, "key bigint, fingerprint bigint")
    )
    assert collect_sorted(clusters_df) == reference_components(printed)


def test_skewed_bucket_is_split_into_small_tiles_and_core_component_is_compared_once(
    spark, monkeypatch
):
    tile_sizes = []
    original_compare = simhash._compare

    def compare_spy(tiles, n_rows, max_distance):
        sizes = [size for _, size in tiles.groupBy("tile").count().collect()]
        assert sum(sizes) == n_rows
        tile_sizes.extend(sizes)
        return original_compare(tiles, n_rows, max_distance)

    monkeypatch.setattr(simhash, "CROWD_ROWS", 100)
    monkeypatch.setattr(simhash, "SLICE_ROWS", 100)
    monkeypatch.setattr(simhash, "_compare", compare_spy)
    clusters_df = cluster_fingerprints(
        spark.range(4_096).selectExpr("id AS fingerprint", "id AS key")
    )
    assert collect_sorted(clusters_df, "component_id") == [(0,)] * 4_096
    assert max(tile_sizes) <= 300
    assert sum(tile_sizes) == 5 * 4_096


def test_cross_component_tiles_cover_all_pairs_except_within_core_component(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "SLICE_ROWS", 10)
    bucket_df = spark.range(90).selectExpr(
        "id AS fingerprint", "7L AS bucket", "if(id < 60, 0, id DIV 2) AS piece"
    )
    tiles_df, n_rows = simhash._build_cross_component_tiles(bucket_df)
    rows = collect_sorted(tiles_df, "tile", "side", "fingerprint")
    candidate_pairs = [
        tuple(sorted((left, right)))
        for (left_tile, left_side, left), (
            right_tile,
            right_side,
            right,
        ) in combinations(rows, 2)
        if left_tile == right_tile and left_side == -right_side
    ]
    assert len(rows) == n_rows
    assert sorted(candidate_pairs) == [
        pair for pair in combinations(range(90), 2) if pair[1] >= 60
    ]


def test_near_dedup_matches_reference(spark):
    rng = random.Random(7)
    originals = [generate_text(rng, 600) for _ in range(12)]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_long_text(),
        *originals,
        *(text + " Thanks" for text in originals),
        "a b c d e",
        "a b c",
    ]
    rows = [*enumerate(texts), (0, None), (5, texts[5])]
    documents_df = make_documents_df(spark, rows)
    expected = reference_components(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    )
    assert collect_sorted(find_near_duplicates(documents_df)) == expected

    deduped_df = drop_near_duplicates(documents_df)
    representative_ids = sorted({component_id for _, _, component_id in expected})
    assert len(representative_ids) < len(texts) - 12
    assert deduped_df.dtypes == documents_df.dtypes
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        (doc_id, texts[doc_id]) for doc_id in representative_ids
    ]


def test_near_dedup_clusters_rows_with_null_ids(spark):
    documents_df = make_documents_df(
        spark, [(None, "a b"), (7, "a  b"), (None, "c d"), (None, "c  d")]
    )
    (
        (_, ab_component),
        (_, ab_null_id_component),
        (_, cd_component),
        (_, cd_duplicate_component),
    ) = collect_sorted(find_near_duplicates(documents_df), "doc_id", "component_id")
    assert (
        ab_component
        == ab_null_id_component
        == 7
        != cd_component
        == cd_duplicate_component
    )
    assert collect_sorted(
        drop_near_duplicates(documents_df).selectExpr("doc_id", "left(text, 1)")
    ) == [(7, "a"), (None, "c")]


def test_empty_table_has_no_near_duplicates(spark):
    documents_df = make_documents_df(spark, [])
    assert (
        find_near_duplicates(documents_df).collect()
        == drop_near_duplicates(documents_df).collect()
        == []
    )

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from outskirts.llm.sharding import (
    assign_balanced_shards,
    build_links_by_key,
    write_shards,
)
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import make_documents_df


def place(spark, doc_sizes, edges, n_shards, **options):
    """Assign shards, assert that every row has a unique slot, and return the shard per ID and the shard sizes."""
    documents_df = make_documents_df(spark, doc_sizes, "doc_id bigint, size bigint")
    assignments_df = assign_balanced_shards(
        documents_df, make_df(spark, edges, "a bigint, b bigint"), n_shards, **options
    )
    assert assignments_df.columns == [*documents_df.columns, "slot"]
    rows = collect_sorted(assignments_df, "shard", "slot", "doc_id", "size")
    assert Counter(row[2:] for row in rows) == Counter(doc_sizes)
    slots_by_shard = defaultdict(list)
    shard_sizes = [0] * n_shards
    for shard, slot, _, size in rows:
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size or 0
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert len({(doc_id, shard) for shard, _, doc_id, _ in rows}) == len(
        {row[2] for row in rows}
    )
    return {doc_id: shard for shard, _, doc_id, _ in rows}, shard_sizes


def count_cut_edges(shard_by_id, edges):
    return sum(shard_by_id[a] != shard_by_id[b] for a, b in edges)


def test_build_links_by_key_creates_one_star_graph_per_key(spark):
    rows = [(5, "x"), (2, "x"), (9, "x"), (3, "y"), (4, None), (6, None), (None, "y")]
    assert collect_sorted(
        build_links_by_key(make_documents_df(spark, rows), "text")
    ) == [(5, 2), (9, 2)]


def test_small_groups_are_colocated_in_balanced_shards(spark):
    rng = random.Random(10)
    doc_sizes = [(doc_id, int(rng.lognormvariate(7, 1))) for doc_id in range(2_000)]
    edges = [
        (hub + offset, hub)
        for hub in range(0, 1_000, 10)
        for offset in range(1, rng.randint(2, 9))
    ]
    shard_by_id, shard_sizes = place(spark, doc_sizes, edges, 12)
    assert count_cut_edges(shard_by_id, edges) == 0
    assert max(shard_sizes) - min(shard_sizes) < 0.01 * min(shard_sizes)


def test_skewed_group_fills_one_shard_without_overloading_it(spark):
    large_group_edges = [(doc_id, 0) for doc_id in range(1, 2_000)]
    small_group_edges = [(doc_id, doc_id // 10 * 10) for doc_id in range(2_000, 2_400)]
    shard_by_id, shard_sizes = place(
        spark,
        [(doc_id, 10) for doc_id in range(6_000)],
        large_group_edges + small_group_edges,
        10,
    )
    assert count_cut_edges(shard_by_id, small_group_edges) == 0
    assert max(shard_sizes) - min(shard_sizes) <= 10
    assert (
        len(large_group_edges) - count_cut_edges(shard_by_id, large_group_edges) > 500
    )


def test_label_propagation_finds_communities_when_every_document_has_edges(spark):
    rng = random.Random(11)
    edges = [
        (doc_id, doc_id // 25 * 25 + rng.randrange(25))
        for doc_id in range(600)
        for _ in range(3)
    ]
    doc_sizes = [(doc_id, 100) for doc_id in range(600)]
    initial_shards, _ = place(spark, doc_sizes, edges, 4, max_steps=0)
    final_shards, shard_sizes = place(
        spark, doc_sizes, edges, 4, slack=0.05, max_steps=8
    )
    assert count_cut_edges(final_shards, edges) < 0.5 * count_cut_edges(
        initial_shards, edges
    )
    assert max(shard_sizes) <= 1.05 * sum(shard_sizes) / 4


def test_shard_assignment_handles_edge_case_inputs(spark):
    doc_sizes = [
        (1, 5),
        (1, 5),
        (2, None),
        (3, 10**12),
        (None, 7),
        (4, 0),
        (-(2**62), 5),
    ]
    shard_by_id, _ = place(
        spark, doc_sizes, [(1, 2), (2, 1), (1, 2), (3, 3), (4, None), (4, 99)], 40
    )
    assert shard_by_id[1] == shard_by_id[2]


def test_shards_are_written_in_slot_order(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id}", 7) for doc_id in [None, 5, *range(60)]]
    documents_df = make_documents_df(
        spark, rows, "doc_id bigint, text string, size int"
    )
    assignments_df = assign_balanced_shards(
        documents_df.select("doc_id", "size"),
        build_links_by_key(documents_df, "text"),
        4,
    )
    written_df = write_shards(documents_df, assignments_df, str(tmp_path))
    assert collect_sorted(written_df, "doc_id", "text") == collect_sorted(
        documents_df, "doc_id", "text"
    )
    files = sorted(tmp_path.glob("shard=*/*.parquet"))
    written_ids = [
        doc_id
        for path in files
        for doc_id in pq.ParquetFile(path).read()["doc_id"].to_pylist()
    ]
    assert written_ids == [
        doc_id
        for _, _, doc_id in collect_sorted(assignments_df, "shard", "slot", "doc_id")
    ]


def test_empty_table_produces_empty_shards(spark):
    assert place(spark, [], [], 3) == ({}, [0, 0, 0])

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from outskirts.llm import exact_dedup
from outskirts.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from outskirts.operators import skew
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_long_text,
    lower_ascii,
)


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows where a third share one text. One row to keep and one to drop each appear twice."""
    rng = random.Random(4)
    texts = [rng.choice(["Hot text", "HOT TEXT"]) for _ in range(200)]
    texts += [f"Text {rng.randrange(250)}" for _ in range(400)]
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                generate_long_text(),
                generate_long_text().upper(),
                generate_long_text() + ".",
            ],
            start=-100,
        )
    )
    return [*rows, rows[0], rows[-1]]


def reference_duplicate_groups(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[hashlib.sha256(lower_ascii(text).encode()).digest()].append(
            doc_id
        )
    return ids_by_digest


@pytest.mark.parametrize("counters", [1, 8, 10_000])
def test_duplicate_groups_are_independent_of_broadcast_digests(spark, rows, counters):
    groups_df = find_exact_duplicates(make_documents_df(spark, rows), counters)
    expected = [
        (doc_id, digest, max(ids), len(ids))
        for digest, ids in reference_duplicate_groups(rows).items()
        for doc_id in ids
    ]
    assert collect_sorted(groups_df) == sorted(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_dedup_keeps_one_row_per_group_and_preserves_schema(
    spark, rows, monkeypatch, setting, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    documents_df = make_documents_df(spark, rows)
    deduped_df = drop_exact_duplicates(documents_df, counters=8)
    assert deduped_df.dtypes == documents_df.dtypes
    expected_ids = {max(ids) for ids in reference_duplicate_groups(rows).values()}
    assert collect_sorted(deduped_df, "doc_id", "text") == sorted(
        {row for row in rows if row[0] in expected_ids}
    )


@pytest.mark.parametrize("counters", [1, 100])
def test_dedup_keeps_null_id_only_when_all_group_ids_are_null(spark, counters):
    documents_df = make_documents_df(
        spark, [(None, "a"), (-5, "a"), (None, "b"), (None, "B"), (None, None)]
    )
    actual = collect_sorted(
        find_exact_duplicates(documents_df, counters), "doc_id", "keep_id", "group_size"
    )
    assert actual == [
        (-5, -5, 2),
        (None, -5, 2),
        (None, None, 1),
        (None, None, 2),
        (None, None, 2),
    ]
    deduped_df = drop_exact_duplicates(documents_df, counters).selectExpr(
        "doc_id", "lower(text)"
    )
    assert collect_sorted(deduped_df) == [(-5, "a"), (None, "b"), (None, None)]


def test_misra_gries_error_bound_holds_across_merges(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FAN_IN", 3)
    rng, counters = random.Random(5), 12
    rows = [(rng.randrange(20), int(rng.paretovariate(0.5))) for _ in range(6_000)]
    summary = dict(
        collect_sorted(
            misra_gries(make_df(spark, rows, "block int, item bigint"), 20, counters)
        )
    )
    assert 0 < len(summary) <= counters
    for key, count in Counter(key for _, key in rows).items():
        assert count - len(rows) / (counters + 1) <= summary.get(key, 0) <= count


def test_empty_table_has_no_duplicates(spark):
    documents_df = make_documents_df(spark, [])
    assert (
        find_exact_duplicates(documents_df).collect()
        == drop_exact_duplicates(documents_df).collect()
        == []
    )

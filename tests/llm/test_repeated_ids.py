"""Tests for duplicate ``doc_id`` values, which occur when two crawls are merged. All texts are synthetic."""

import random

import pytest

from outskirts.llm.decontamination import drop_contaminated, find_contamination
from outskirts.llm.exact_dedup import drop_exact_duplicates
from outskirts.llm.simhash import drop_near_duplicates, find_near_duplicates
from outskirts.llm.training import sample_training_data
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import SCHEMAS, make_documents_df, make_labels_df, generate_text


@pytest.mark.parametrize("counters", [1, 100])
def test_exact_dedup_keeps_distinct_texts_with_shared_id(spark, counters):
    rows = [
        (1, "copied"),
        (1, "unique"),
        (2, "copied"),
        (3, "one"),
        (3, "other"),
        (4, "case"),
        (4, "CASE"),
    ]
    deduped_df = drop_exact_duplicates(
        make_documents_df(spark, rows), counters
    ).selectExpr("doc_id", "lower(text)")
    assert collect_sorted(deduped_df) == rows[1:-1]


def test_near_dedup_does_not_cluster_unrelated_texts_with_shared_id(spark):
    text_a, text_b = (generate_text(random.Random(seed), 5_000) for seed in (1, 2))
    rows = [
        (1, text_a),
        (5, f"{text_a} and more"),
        (5, text_b),
        (5, f"{text_b} "),
        (9, f"{text_b} and more"),
    ]
    documents_df = make_documents_df(spark, rows)
    assert collect_sorted(
        find_near_duplicates(documents_df), "doc_id", "component_id"
    ) == [(1, 1), (5, 1), (5, 5), (5, 5), (9, 5)]
    assert collect_sorted(
        drop_near_duplicates(documents_df).selectExpr("doc_id", "trim(text)")
    ) == [(1, text_a), (5, text_b)]


def test_decontamination_keeps_clean_texts_sharing_id_with_contaminated_text(spark):
    passage = "which of these rivers is longer than all the other ones"
    documents_df = make_documents_df(spark, [(1, passage), (1, "two words"), (1, None)])
    benchmark_df = make_df(spark, [(7, passage)], SCHEMAS["benchmark"])
    assert collect_sorted(
        find_contamination(documents_df, benchmark_df), "n_words", "n_hit"
    ) == [(0, 0), (2, 0), (11, 11)]
    assert collect_sorted(drop_contaminated(documents_df, benchmark_df), "text") == [
        ("two words",),
        (None,),
    ]


@pytest.mark.parametrize("text", ["", "much repeated " * 5])
def test_training_sample_deduplicates_repeated_rows(spark, text):
    rows = [(0, text)] * 200 + [(doc_id, f"text {doc_id}") for doc_id in range(1, 40)]
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id, _ in rows])
    sample_df = sample_training_data(
        make_documents_df(spark, rows), labels_df, max_rows=50, max_bytes=1_000, seed=1
    )
    assert collect_sorted(sample_df, "doc_id", "text", "weight") == [
        (*row, 1) for row in sorted(set(rows))
    ]

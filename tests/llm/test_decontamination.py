import math
import random
import re

import pytest

from outskirts.llm import decontamination
from outskirts.llm.decontamination import drop_contaminated, find_contamination
from outskirts.operators import skew
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    make_documents_df,
    generate_long_text,
    lower_ascii,
    generate_text,
)


def words(text):
    return tuple(re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower_ascii(text)))


def reference_contamination(rows, items, is_match=tuple.__eq__):
    """Return ``doc_id, n_words, hit positions, item ids`` by checking every benchmark n-gram at every position."""
    ngrams = [
        (item_id, item_words[start : start + 10])
        for item_id, text in items
        if (item_words := words(text))
        for start in range(max(len(item_words) - 9, 1))
    ]
    results = []
    for doc_id, text in rows:
        doc_words = words(text)
        hit_positions = set()
        matched_item_ids = set()
        for item_id, ngram in ngrams:
            for start in range(len(doc_words) - len(ngram) + 1):
                if is_match(doc_words[start : start + len(ngram)], ngram):
                    hit_positions.update(range(start, start + len(ngram)))
                    matched_item_ids.add(item_id)
        results.append(
            (
                doc_id,
                len(doc_words),
                sorted(hit_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return sorted(results)


def collect_contamination(contamination_df):
    results = []
    for row in contamination_df.collect():
        hit_positions = [
            position for span in row.spans for position in range(span.start, span.end)
        ]
        assert row.n_hit == len(hit_positions)
        results.append((row.doc_id, row.n_words, hit_positions, row.item_ids))
    return sorted(results)


@pytest.fixture(scope="module")
def items():
    rng = random.Random(8)
    long_items = [generate_text(rng, length) for length in (10, 11, 25, 30)]
    short_items = [
        "Zebra",
        "two WORDS",
        "one-two three",
        "1 2 3 4 5 6 7 8 9",
        "ÄÖÜ İstanbul",
        "x " * 12,
    ]
    items = list(
        enumerate([*long_items, *short_items, long_items[2], None, "", "?!"], start=7)
    )
    return [*items, items[0], (None, "item without a name")]


@pytest.fixture(scope="module")
def rows(items):
    rng = random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 40,
        "x " * 9,
        "zebras and a ZEBRA!",
        "an item without a name",
        "1 2 3 4 5 6 7 8",
    ]
    for _, text in items[:10]:
        item_words = words(text)
        edited_words = [*item_words[:2], "other", *item_words[3:]]
        for variant in (
            item_words,
            item_words[:9],
            item_words[1:],
            item_words[3:14],
            edited_words,
            item_words[::-1],
        ):
            texts += [
                " ".join(variant),
                f"{generate_text(rng, 20)} {', '.join(variant).title()}\n{generate_text(rng, 20)}",
            ]
    rows = list(enumerate(texts))
    return [*rows, rows[0], rows[20]]


@pytest.mark.parametrize(("broadcast_bytes", "sieve_bits"), [(0, 1), (2**20, 20)])
def test_contamination_matches_brute_force(
    spark, rows, items, monkeypatch, setting, broadcast_bytes, sieve_bits
):
    monkeypatch.setattr(decontamination, "SIEVE_BITS", sieve_bits)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(skew, "MIN_SHARD_ROWS", 5)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    benchmark_df = make_documents_df(spark, items, SCHEMAS["benchmark"])
    contamination_df = find_contamination(make_documents_df(spark, rows), benchmark_df)
    assert collect_contamination(contamination_df) == reference_contamination(
        rows, items
    )


def test_lower_containment_threshold_finds_partial_matches(spark, rows, items):
    def is_half_contained(doc_ngram, item_ngram):
        starts = range(max(len(item_ngram) - 3, 1))
        return sum(
            doc_ngram[i : i + 4] == item_ngram[i : i + 4] for i in starts
        ) >= math.ceil(len(starts) / 2)

    contamination_df = find_contamination(
        make_documents_df(spark, rows),
        make_df(spark, items, SCHEMAS["benchmark"]),
        containment=0.5,
    )
    assert (
        collect_contamination(contamination_df)
        == reference_contamination(rows, items, is_half_contained)
        != reference_contamination(rows, items)
    )


def test_drops_only_contaminated_documents_regardless_of_match_position(spark):
    passage = "which of these rivers is longer than all the other ones"
    rows = [
        (1, f"{generate_long_text()} {passage}"),
        (2, generate_long_text()),
        (3, None),
        (3, None),
        (None, passage[:30]),
    ]
    documents_df = make_documents_df(spark, [*rows, (None, passage)])
    benchmark_df = make_df(spark, [(1, passage)], SCHEMAS["benchmark"])
    assert collect_sorted(
        find_contamination(documents_df, benchmark_df), "doc_id", "n_hit"
    )[-2:] == [(None, 0), (None, 11)]
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.dtypes == documents_df.dtypes
    assert collect_sorted(clean_df, "doc_id", "text") == rows[1:]


def test_empty_tables_have_no_contamination(spark, items):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_df(spark, items, SCHEMAS["benchmark"])
        ).collect()
        == []
    )
    contamination_df = find_contamination(
        make_documents_df(spark, [(1, "Some words")]),
        make_df(spark, [], SCHEMAS["benchmark"]),
    )
    assert collect_sorted(contamination_df) == [(1, 2, 0, [], [])]

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from outskirts.llm import word_cache
from outskirts.llm.backtracking import BacktrackingTokenizer
from outskirts.llm.sentence_pieces import (
    MODEL_FILE,
    PieceCodec,
    SentencePieceTokenizer,
    encode_documents,
)
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_to_texts,
    make_documents_df,
    generate_long_text,
    generate_text,
)


@pytest.fixture(scope="module")
def model():
    return word_cache.read_tokenizer_file(MODEL_FILE)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=2, max_size=4), st.integers(0, 4), max_size=40
    ),
    st.text("abcd"),
)
def test_backtracking_matches_bpe_merging_for_any_scores(scores, text):
    tokenizer = BacktrackingTokenizer(scores)
    assert tokenizer.split(text) == tokenizer.merge(text)


def test_backtracks_when_longest_match_has_no_valid_continuation():
    assert BacktrackingTokenizer({"cd": 3, "ab": 2, "abc": 1}).split("abcd") == [
        "ab",
        "cd",
    ]


@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(
        st.one_of(st.text(), st.text(" ▁\r\n=-*thein.", max_size=80)), max_size=8
    )
)
def test_encoding_matches_sentencepiece(codec, library, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_encoding_repeated_spaces_and_random_pieces_matches_sentencepiece(
    codec, library
):
    rng = random.Random(1)
    texts = [
        f"a{' ' * length}{suffix}"
        for length in range(70)
        for suffix in ("", "the", "\r", "7")
    ]
    texts += [
        library.decode(rng.choices(range(259, len(library)), k=12))
        for _ in range(3_000)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=400, deadline=None)
@given(
    ids=st.lists(
        st.one_of(
            st.integers(0, 2),
            st.integers(0, 300),
            st.integers(0, 31_999),
            st.just(28_705),
        )
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(codec, library, ids):
    id_lists = [ids, [], ids[::-1]]
    decoded = codec.decode(pa.array(id_lists, word_cache.ID_LISTS)).to_pylist()
    assert decoded == [
        library.decode(token_ids) if token_ids else "" for token_ids in id_lists
    ]


def test_full_cache_does_not_affect_encoding(model, library, monkeypatch):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 2_000)
    codec, rng = PieceCodec(model), random.Random(2)
    for text in [generate_text(rng, 30) for _ in range(20)]:
        assert codec.encode(pa.array([text])).to_pylist() == [library.encode(text)]


def test_rejects_out_of_range_ids_and_unsupported_models(codec, model):
    with pytest.raises(ValueError, match="ids must lie"):
        codec.decode(pa.array([[32_000]], word_cache.ID_LISTS))
    # These bytes enable remove_extra_whitespaces in the model proto, which collapses repeated spaces.
    with pytest.raises(ValueError, match="byte-pair model"):
        PieceCodec(model + b"\x1a\x02\x20\x01")


def test_encode_documents_handles_edge_cases(spark, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_long_text(), "x" * 50_000]),
        (4, "a"),
        (None, "no id"),
    ]
    documents_df = make_documents_df(spark, rows)
    encoded_df = encode_documents(documents_df)
    assert encoded_df.columns == [*documents_df.columns, "round_trip"]
    assert all(
        round_trips == ("▁" not in (text or ""))
        for text, round_trips in collect_sorted(encoded_df, "text", "round_trip")
    )
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert collect_sorted(encoded_df, "doc_id", "ids") == [
        *sorted(expected[:-1]),
        expected[-1],
    ]
    assert encode_documents(make_documents_df(spark, [])).collect() == []


def test_encode_decode_round_trip(spark):
    tokenizer = SentencePieceTokenizer(spark)
    decoded = apply_to_texts(
        spark, lambda text: tokenizer.decode(tokenizer.encode(text)), EDGE_CASE_TEXTS
    )
    assert decoded == [(text or "").replace("▁", " ") for text in EDGE_CASE_TEXTS]
    assert collect_sorted(
        make_df(spark, [(None,)], "ids array<int>").select(tokenizer.decode("ids"))
    ) == [("",)]

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from outskirts.llm.text_encoder import TextEncoder
from outskirts.llm.token_shards import TOKENIZER_FILE, TokenShards, write_token_shards
from outskirts.llm.wavelet import WaveletMatrix
from outskirts.llm.word_cache import read_tokenizer_file
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_long_text,
    generate_text,
)

EOS_TOKEN_ID = 2


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoder_and_library(request):
    tokenizer_json = read_tokenizer_file(request.param)
    return TextEncoder(tokenizer_json), Tokenizer.from_buffer(tokenizer_json)


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Write small shards and return their directory and the expected ``(doc_id, token_ids)`` rows, sorted by ID."""
    rng = random.Random(3)
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(TOKENIZER_FILE))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_long_text(),
        *(generate_text(rng, rng.randint(1, 200)) for _ in range(60)),
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True))
    rows.append(rows[5])
    output_dir = tmp_path_factory.mktemp("tokens")
    write_token_shards(
        make_documents_df(spark, rows),
        str(output_dir),
        EOS_TOKEN_ID,
        shard_tokens=1_500,
    )
    rows.sort(key=lambda row: row[0])
    return output_dir, [
        (
            doc_id,
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID],
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("length", [1, 63, 64, 511, 512, 513, 5_000])
@pytest.mark.parametrize("n_tokens", [1, 2, 5, 256, 257, 70_000])
def test_wavelet_matrix_queries_match_numpy(length, n_tokens):
    rng = np.random.default_rng(length)
    tokens = rng.integers(n_tokens, size=length)
    original = WaveletMatrix.of(tokens)
    matrix = WaveletMatrix.from_bytes(original.alphabet, original.to_bytes(), length)
    assert np.array_equal(matrix.tokens(), tokens)
    assert np.array_equal(matrix.access(np.arange(length)), tokens)
    for token in [*tokens[:4], n_tokens]:
        start, stop = sorted(rng.integers(length + 1, size=2))
        assert matrix.count(token, start, stop) == np.sum(tokens[start:stop] == token)
        assert np.array_equal(
            matrix.select(token, np.arange(matrix.count(token))),
            np.flatnonzero(tokens == token),
        )


_SPACES = " \t\r\n\x85\xa0\x1c\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}"
_FRAGMENTS = st.sampled_from(
    [*_SPACES, *"aZé×÷ж7!.,'[{@日", "  ", "\n\n", "'s", "'ll", "<|endoftext|>"]
)


@settings(max_examples=600, deadline=None)
@given(
    texts=st.lists(
        st.one_of(st.text(), st.lists(_FRAGMENTS, max_size=20).map("".join)), max_size=6
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder_and_library, texts):
    encoder, tokenizer = encoder_and_library
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_documents_round_trip_in_id_order(spark, written):
    output_dir, expected = written
    shards = TokenShards(spark, str(output_dir))
    start_offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    expected_rows = [
        (doc_id, start, len(ids), ids)
        for (doc_id, ids), start in zip(expected, start_offsets, strict=False)
    ]
    assert collect_sorted(shards.documents()) == expected_rows
    assert collect_sorted(shards.documents(packed=True)) == [
        (*row[:3], np.array(row[3], "<u4").tobytes()) for row in expected_rows
    ]


def test_each_shard_is_one_compressed_file(spark, written):
    output_dir, _ = written
    file_metadata = [
        pq.ParquetFile(path).metadata
        for path in (output_dir / "shards").glob("*.parquet")
    ]
    assert [metadata.num_rows for metadata in file_metadata] == [1] * TokenShards(
        spark, str(output_dir)
    ).manifest.count()
    assert len(file_metadata) > 5
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}


def test_token_range_count_and_occurrence_queries_across_shards(spark, written):
    output_dir, expected = written
    shards = TokenShards(spark, str(output_dir))
    occurrences = [
        (token, doc_id, offset)
        for doc_id, ids in expected
        for offset, token in enumerate(ids)
    ]
    sequence = [token for token, _, _ in occurrences]
    assert (
        collect_sorted(shards.tokens_between(700, 9_000))
        == list(enumerate(sequence))[700:9_000]
    )
    assert shards.tokens_between(len(sequence), len(sequence) + 5).isEmpty()

    query_tokens = [EOS_TOKEN_ID, 13, 262, 50_000]
    assert dict(collect_sorted(shards.counts(query_tokens))) == Counter(
        token for token in sequence if token in query_tokens
    )
    range_counts = Counter(
        token for token in sequence[900:8_000] if token in query_tokens
    )
    assert dict(collect_sorted(shards.counts(query_tokens, 900, 8_000))) == range_counts
    assert collect_sorted(shards.occurrences(13)) == [
        (position, *row[1:]) for position, row in enumerate(occurrences) if row[0] == 13
    ]


def test_null_doc_ids_are_written_first(spark, tmp_path):
    shards = write_token_shards(
        make_documents_df(spark, [(1, None), (None, "a")]),
        str(tmp_path),
        EOS_TOKEN_ID,
        shard_tokens=1,
    )
    assert collect_sorted(shards.documents()) == [
        (1, 2, 1, [EOS_TOKEN_ID]),
        (None, 0, 2, [64, EOS_TOKEN_ID]),
    ]


def test_empty_input_produces_empty_shards(spark, tmp_path):
    shards = write_token_shards(
        make_documents_df(spark, []), str(tmp_path), EOS_TOKEN_ID
    )
    assert (
        shards.documents().collect()
        == shards.counts([EOS_TOKEN_ID]).collect()
        == shards.occurrences(EOS_TOKEN_ID).collect()
        == []
    )

"""Tests for the built-in jobs and the corpus pipeline on sample, edge-case and empty tables."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from outskirts.llm import jobs, jobs_sql
from outskirts.llm.sentence_pieces import MODEL_FILE
from outskirts.llm.token_shards import TOKENIZER_FILE
from outskirts.llm.word_cache import read_tokenizer_file
from outskirts.sources.tables import read_table
from outskirts.workspace import materialize
from tests.helpers import assert_matches_sql, connect_duckdb, collect_sorted, sample_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    write_corpus,
)
from tests.llm.test_simhash import reference_components, reference_fingerprint

DOCUMENT_JOBS = [
    jobs.piece_round_trip,
    jobs.token_shard_index,
    jobs.quality_scores,
    jobs.language_predictions,
    jobs.near_duplicate_groups,
    jobs.toxicity_scores,
    jobs.benchmark_contamination,
    jobs.exact_duplicate_groups,
    jobs.shard_assignment,
]


@pytest.fixture(scope="module")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(sample):
    return dict(
        connect_duckdb(sample)
        .sql("SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id")
        .fetchall()
    )


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=[
            (doc_id, text, [None, "aa", "bb"][doc_id % 3], None, None)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ],
        labels=[
            (doc_id, [0, 1, 1, None][doc_id % 4], [None, 0, 1][doc_id % 3])
            for doc_id in range(20)
        ],
        benchmark=[(10, "two words"), (9, "TWO"), (3, None), (4, "")],
        pages=[
            (1, None, None),
            (2, "http://example.org/" + "9" * 30, None),
            (3, "http://example.org/4", ""),
        ],
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_jobs_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        jobs.exact_duplicate_groups(spark, data_dir).toArrow(),
        jobs_sql.EXACT_DUPLICATE_GROUPS,
        data_dir,
    )
    assert_matches_sql(
        jobs.benchmark_contamination(spark, data_dir).toArrow(),
        jobs_sql.BENCHMARK_CONTAMINATION,
        data_dir,
    )


@pytest.mark.parametrize(
    "job", [*DOCUMENT_JOBS, jobs.url_verdicts], ids=lambda job: job.__name__
)
def test_jobs_return_every_row_of_edge_case_and_empty_tables(spark, odd, tmp_path, job):
    rows = job(spark, odd).drop("grown_shard", "rule").collect()
    assert sorted(row[0] for row in rows) == (
        list(range(len(EDGE_CASE_TEXTS))) if job in DOCUMENT_JOBS else [1, 2, 3]
    )
    assert not any(None in list(row) for row in rows)
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_round_trip_digests_match_sentencepiece(spark, sample, texts):
    reference_tokenizer = SentencePieceProcessor(
        model_proto=read_tokenizer_file(MODEL_FILE)
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(reference_tokenizer.decode(ids)),
        )
        for doc_id, ids in zip(
            texts, reference_tokenizer.encode(list(texts.values())), strict=True
        )
    ]
    assert collect_sorted(jobs.piece_round_trip(spark, sample)) == expected


def test_token_shard_index_matches_reference_tokenizer(spark, sample, texts):
    reference_tokenizer = Tokenizer.from_buffer(read_tokenizer_file(TOKENIZER_FILE))
    encodings = reference_tokenizer.encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    token_arrays = [
        np.array([*encoding.ids, jobs.END_ID], "<u4") for encoding in encodings
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (*id_and_offset, len(ids), zlib.crc32(ids))
        for *id_and_offset, ids in zip(texts, offsets, token_arrays, strict=False)
    ]
    assert collect_sorted(jobs.token_shard_index(spark, sample)) == expected


@pytest.mark.parametrize(
    ("job", "truth", "column"),
    [
        (jobs.quality_scores, "quality FROM labels", "predicted"),
        (jobs.toxicity_scores, "toxic FROM labels", "predicted"),
        (jobs.language_predictions, "lang FROM documents", "lang_pred"),
    ],
)
def test_per_class_recall_on_held_out_documents(spark, job, truth, column):
    data_dir = sample_dir("sf0.1")
    predictions_pdf = job(spark, data_dir).toArrow().to_pandas()
    assert predictions_pdf["held_out"].tolist() == [
        is_held_out(doc_id) for doc_id in predictions_pdf["doc_id"]
    ]
    labels_pdf = (
        connect_duckdb(data_dir)
        .sql(f"SELECT doc_id, {truth}")
        .df()
        .set_axis(["doc_id", "truth"], axis=1)
    )
    held_out_pdf = predictions_pdf[predictions_pdf["held_out"]].merge(
        labels_pdf.dropna()
    )
    assert (held_out_pdf[column] == held_out_pdf["truth"]).groupby(
        held_out_pdf["truth"]
    ).mean().min() >= 0.9


def test_training_labels_exclude_held_out_documents(spark, sample):
    training_rows = collect_sorted(
        jobs.get_training_labels(read_table(spark, sample, "labels"), "toxic"), "doc_id"
    )
    labelled_rows = (
        connect_duckdb(sample)
        .sql("SELECT doc_id FROM labels ORDER BY doc_id")
        .fetchall()
    )
    assert training_rows == [row for row in labelled_rows if not is_held_out(*row)]


def test_shards_are_balanced_and_colocate_duplicate_texts(spark, sample, texts):
    assignments_pdf = (
        jobs.shard_assignment(spark, sample)
        .toArrow()
        .to_pandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert assignments_pdf["size"].tolist() == [
        len(text.encode()) + 16 for text in texts.values()
    ]
    assert assignments_pdf["text_crc32"].tolist() == [
        zlib.crc32(text.encode()) for text in texts.values()
    ]
    shard_sizes = assignments_pdf.groupby("shard")["size"].sum()
    assert shard_sizes.index.tolist() == list(range(40))
    assert shard_sizes.max() <= 1.02 * shard_sizes.min()
    assert assignments_pdf.groupby(texts)["shard"].nunique().max() == 1


def test_each_pipeline_stage_processes_previous_stage_output(spark, sample, texts):
    stage_df = documents_df = read_table(spark, sample, "documents")
    ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = materialize(stage(spark, stage_df, sample))
        assert stage_df.dtypes == documents_df.dtypes
        ids_per_stage.append(
            [doc_id for (doc_id,) in collect_sorted(stage_df, "doc_id")]
        )
    high_quality_ids, exact_deduped_ids, near_deduped_ids, clean_ids = ids_per_stage
    assert (
        len(texts)
        > len(high_quality_ids)
        > len(exact_deduped_ids)
        > len(near_deduped_ids)
        > len(clean_ids)
    )
    assert high_quality_ids == sorted(
        row.doc_id
        for row in jobs.quality_scores(spark, sample).collect()
        if row.predicted
    )
    assert exact_deduped_ids == sorted(
        {lower_ascii(texts[doc_id]): doc_id for doc_id in high_quality_ids}.values()
    )
    component_rows = reference_components(
        [(doc_id, reference_fingerprint(texts[doc_id])) for doc_id in exact_deduped_ids]
    )
    assert near_deduped_ids == sorted(
        {component_id for _, _, component_id in component_rows}
    )
    contaminated_ids = (
        connect_duckdb(sample)
        .sql(jobs_sql.BENCHMARK_CONTAMINATION)
        .filter("contaminated")
        .df()["doc_id"]
    )
    assert clean_ids == sorted(set(near_deduped_ids) - set(contaminated_ids))

    reference_tokenizer = SentencePieceProcessor(
        model_proto=read_tokenizer_file(MODEL_FILE)
    )
    expected = [
        (doc_id, reference_tokenizer.encode(texts[doc_id])) for doc_id in clean_ids
    ]
    assert (
        collect_sorted(corpus_pipeline.run(spark, sample), "doc_id", "ids") == expected
    )


def test_pipeline_stages_handle_edge_case_rows_and_column_name_collisions(spark, odd):
    documents_df = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (4, EDGE_CASE_TEXTS[4]), (None, None)]
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(spark, documents_df, odd)
        assert filtered_df.dtypes == documents_df.dtypes
        assert set() < set(filtered_df.collect()) <= set(documents_df.collect())
    assert (
        len(corpus_pipeline.encode_pieces(spark, documents_df, odd).collect())
        == len(EDGE_CASE_TEXTS) + 2
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []

"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last filters the documents and leaves their schema unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.llm.decontamination import drop_contaminated
from outskirts.llm.exact_dedup import drop_exact_duplicates
from outskirts.llm.jobs import get_training_labels
from outskirts.llm.quality import drop_low_quality, fit_quality_model
from outskirts.llm.sentence_pieces import encode_documents
from outskirts.llm.simhash import drop_near_duplicates
from outskirts.sources.tables import read_table
from outskirts.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labeled documents and drop the documents it rejects."""
    labels = get_training_labels(read_table(spark, sf_dir, "labels"), "quality")
    return drop_low_quality(docs, fit_quality_model(docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the last occurrence."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the first document in each connected component of SimHash matches."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``ids``, a token count and a round-trip decoding flag."""
    return (
        encode_documents(docs)
        .drop("text")
        .withColumn("n_tokens", F.size("ids").cast("bigint"))
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the shared directory."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)

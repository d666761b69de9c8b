"""Predefined jobs over a directory containing the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables.

Each job applies one operator to a whole table and returns one row per document or page. Large outputs are reduced
to digests, which makes the reports cheap to store and to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.llm import (
    decontamination,
    exact_dedup,
    language,
    quality,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from outskirts.llm.sentence_pieces import MODEL_FILE, SentencePieceTokenizer
from outskirts.llm.text import null_to_empty
from outskirts.llm.token_shards import TOKENIZER_FILE, write_token_shards
from outskirts.llm.training import is_held_out
from outskirts.llm.url_filter import Rule
from outskirts.operators.skew import salted_join
from outskirts.sources.tables import read_table
from outskirts.workspace import materialize, new_scratch_path

END_ID = 2
N_SHARDS = 40

# Per-document overhead in a shard, in addition to the text.
RECORD_BYTES = 16

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def get_training_labels(table: DataFrame, label_column: str) -> DataFrame:
    """Return ``doc_id, label`` for rows that are not held out, taking the label from ``label_column``."""
    return table.filter(~is_held_out()).select(
        "doc_id", F.col(label_column).alias("label")
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str = MODEL_FILE
) -> DataFrame:
    """Return each document's SentencePiece token count and the digests of its token IDs and decoded text."""
    round_trip = (
        SentencePieceTokenizer(spark, model_path).round_trip("text").alias("pieces")
    )
    encoded = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", round_trip)
        .select("doc_id", "pieces.*")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _array_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_shard_index(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str = TOKENIZER_FILE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token shards and read back each document's start offset, token count and checksum."""
    path = output_dir or new_scratch_path(spark, "token-shards")
    shards = write_token_shards(
        read_table(spark, data_dir, "documents"), path, END_ID, tokenizer_path
    )
    return shards.documents(packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = quality.MIN_SCORE
) -> DataFrame:
    """Predict each document's probability of being high quality, using a model trained without held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        documents, get_training_labels(read_table(spark, data_dir, "labels"), "quality")
    )
    return _build_score_report(documents, model.score(), min_score)


def toxicity_scores(
    spark: SparkSession, data_dir: str, min_score: float = toxicity.MIN_SCORE
) -> DataFrame:
    """Predict each document's probability of being toxic, using a model trained without held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        documents, get_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    )
    return _build_score_report(documents, model.score(), min_score)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained without held-out documents."""
    documents = read_table(spark, data_dir, "documents")
    model = language.fit_language_model(
        documents, get_training_labels(documents, "lang")
    )
    predictions = documents.select(
        "doc_id", is_held_out().alias("held_out"), model.predict().alias("guess")
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "guess.lang AS lang_pred",
        "guess.score",
        "guess.ambiguous",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the first document in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count, with the count and digest of matching benchmark item IDs."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _array_digest("item_ids").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained document ID and the size of each document's exact-duplicate group."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts.

    ``grown_shard`` is null because size-based assignment does not define where a document moves if a shard is added.
    """
    text = null_to_empty("text")
    document_metadata = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (F.octet_length(text).cast("bigint") + RECORD_BYTES).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        )
    )
    assignments = sharding.assign_balanced_shards(
        document_metadata.drop("digest"),
        sharding.build_links_by_key(document_metadata, "digest"),
        n_shards,
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to the labels of pages with the same URL template.

    Pages are joined to labels on the document ID at the end of their path, and are bad if toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages")
    path_doc_id = F.regexp_extract("path", r"/([0-9]+)(?:/|\.\w+)?$", 1).try_cast(
        "bigint"
    )
    url_doc_ids = (
        url_filter.parse_urls(pages, "url")
        .select("url", path_doc_id.alias("doc_id"))
        .dropna()
    )
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS is_bad"
    )
    tree = url_filter.fit_template_tree(salted_join(url_doc_ids, labels, ["doc_id"]))
    return url_filter.classify_urls(pages, tree, URL_RULES)


def _array_digest(array_column: str) -> Column:
    return F.sha2(F.array_join(F.col(array_column).cast("array<string>"), ","), 256)


def _build_score_report(
    documents: DataFrame, score: Column, min_score: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))

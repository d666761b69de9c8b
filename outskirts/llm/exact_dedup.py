"""Exact deduplication, with heavy hitters resolved map-side to avoid skew.

A Misra-Gries summary identifies candidate heavy-hitter digests. These are counted exactly, and the record to keep
for each confirmed heavy hitter is broadcast. Only the remaining digests are shuffled, and none of them accounts
for more than 1 / (``counters`` + 1) of the rows. Only built-in functions are used.

Texts are duplicates if they are identical after lowercasing A-Z, with null treated as empty. The row with the
largest ``doc_id`` in each group is kept. A row with a null ``doc_id`` is kept only if every ID in its group is
null, in which case ``keep_id`` is null. Different texts that share a ``doc_id`` are deduplicated independently.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outskirts.llm.text import (
    wrap_rows_in_struct,
    document_key,
    lower_ascii,
    deduplicate_by_key,
    exclude_by_key,
)
from outskirts.params import parse_positive_int
from outskirts.workspace import materialize, materialize_with_metrics

# Number of counters per Misra-Gries summary, which also caps the number of rows broadcast.
COUNTERS = 10_000

# Number of summaries combined at each node of the merge tree.
FAN_IN = 128


def find_exact_duplicates(documents: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Return ``doc_id, digest, keep_id, group_size`` per row, where ``digest`` is the SHA-256 of the normalized text.

    Every occurrence of a repeated row is returned and counted in ``group_size``.
    """
    digests, heavy_hitters = _compute_digests_and_heavy_hitters(documents, counters)
    heavy_hitter_rows = digests.join(F.broadcast(heavy_hitters), "digest")
    return heavy_hitter_rows.unionByName(
        _resolve_rare_digests(digests, heavy_hitters)
    ).select("doc_id", "digest", "keep_id", "group_size")


def drop_exact_duplicates(documents: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Keep exactly one row per duplicate group, with all its columns, even if that row occurs multiple times."""
    digests, heavy_hitters = _compute_digests_and_heavy_hitters(documents, counters)
    is_frequent_duplicate = F.expr("digest = frequent AND key != keep_key")
    heavy_hitter_lookup = F.broadcast(
        heavy_hitters.withColumnRenamed("digest", "frequent")
    )
    prefiltered = (
        wrap_rows_in_struct(documents, document_key(), _text_digest())
        .join(heavy_hitter_lookup, is_frequent_duplicate, "left_anti")
        .select("row.*")
    )
    canonical_rows = exclude_by_key(
        prefiltered,
        _resolve_rare_digests(digests, heavy_hitters).filter("key != keep_key"),
    )
    return deduplicate_by_key(canonical_rows, digests)


def misra_gries(items: DataFrame, n_blocks: int, counters: int) -> DataFrame:
    """Build a Misra-Gries summary of at most ``counters`` ``item, weight`` rows from ``block, item`` rows.

    A weight underestimates its item's count by at most 1 / (``counters`` + 1) of the total row count, so every
    item above that frequency is included. Blocks are numbered from 0 and each is summarized by one task.
    Summaries are then tree-merged using the same rule (Agarwal et al., 2012): sum the counters, then subtract
    the largest evicted count from all of them.
    """
    summaries = items.select("block", "item", F.lit(1).alias("weight"))
    rank_window = Window.partitionBy("block").orderBy(F.desc("weight"))
    full_block_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = F.max(
        F.when(F.col("place") > counters, F.col("weight")).otherwise(0)
    ).over(full_block_window)
    while True:
        summaries = (
            summaries.repartition("block")
            .groupBy("block", "item")
            .agg(F.sum("weight").alias("weight"))
            .withColumn("place", F.row_number().over(rank_window))
            .filter(F.col("place") <= counters + 1)
            .withColumn("weight", F.col("weight") - decrement)
            .filter("weight > 0")
            .selectExpr(f"block DIV {FAN_IN} AS block", "item", "weight")
        )
        if n_blocks <= 1:
            return summaries.drop("block")
        n_blocks = -(-n_blocks // FAN_IN)


def _text_digest() -> Column:
    return F.unhex(F.sha2(lower_ascii("text"), 256)).alias("digest")


def _dedup_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions for a duplicate group, keyed by output column name."""
    keep_key = F.max_by("key", F.struct("doc_id", "key"))
    return {
        "keep_id": F.max("doc_id"),
        "keep_key": keep_key,
        "group_size": F.count("*"),
    }


def _compute_digests_and_heavy_hitters(
    documents: DataFrame, counters: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``doc_id, key, digest`` for all rows, and a DataFrame of at most ``counters`` heavy hitters.

    Each heavy hitter has its ``digest`` and the ``_dedup_aggregates`` columns.
    """
    counters = parse_positive_int("counters", counters)
    digests, metrics = materialize_with_metrics(
        documents.select(
            "doc_id",
            document_key(),
            _text_digest(),
            F.spark_partition_id().alias("block"),
        ),
        n_rows=F.count("*"),
        n_blocks=F.max("block") + 1,
    )
    # The summary shuffles only an 8-byte hash per row, without skew. Candidates are then verified on the full digest.
    hashed_digests = digests.withColumn("item", F.xxhash64("digest"))
    candidates = misra_gries(hashed_digests, metrics["n_blocks"] or 1, counters)
    heavy_hitters = (
        hashed_digests.join(F.broadcast(candidates), "item", "left_semi")
        .groupBy("digest")
        .agg(
            *(aggregate.alias(name) for name, aggregate in _dedup_aggregates().items())
        )
        .filter(F.col("group_size") > max(1, metrics["n_rows"] // (counters + 1)))
    )
    return digests.drop("block"), materialize(heavy_hitters)


def _resolve_rare_digests(digests: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    digest_window = Window.partitionBy("digest")
    rare_digests = digests.join(F.broadcast(heavy_hitters), "digest", "left_anti")
    return rare_digests.withColumns(
        {
            name: aggregate.over(digest_window)
            for name, aggregate in _dedup_aggregates().items()
        }
    )

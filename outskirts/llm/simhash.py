"""Near-duplicate detection using SimHash and bit-sliced Hamming distance comparisons.

Fingerprints are deduplicated first, and their bits are split into blocks. Two fingerprints within distance k
differ in at most k blocks, so they share a bucket for at least one block combination (Manku et al., 2007).
Oversized buckets are split into slices, and the first pass compares fingerprints within each slice. This merges
most of a large near-duplicate cluster into one *core* component, whose members need no further comparison with
each other. The second pass compares only the non-core slices against all slices, distributing the slice pairs
across tasks. No match is missed, but matching pairs are never materialized: each task emits only its local
connected components.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.llm.batches import make_batched_udf, sizes_to_offsets, value_lengths
from outskirts.llm.bit_slices import find_hamming_components
from outskirts.llm.text import (
    document_key,
    deduplicate_by_key,
    index_range,
    exclude_by_key,
    split_words,
)
from outskirts.operators.components import merge_local_components
from outskirts.operators.skew import (
    LookupTable,
    salted_join,
    find_oversized_keys,
    get_shuffle_partitions,
    spread,
)
from outskirts.params import parse_positive_int
from outskirts.workspace import materialize, materialize_with_count

SEPARATOR = r"[\x20\x09-\x0D]+"

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Bucket keys use enough bits to keep a bucket of unrelated fingerprints below this size.
BUCKET_ROWS = 1_024

# Buckets above this size are oversized, and are split into slices of about this size to find their core.
CROWD_ROWS = 4_096

# Cross-slice comparisons use larger slices to reduce row replication in the shuffle.
SLICE_ROWS = 16_384

_BITS = 64


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id, key, fingerprint``, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Word shingles are ASCII-lowercased and weighted by frequency. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a null or blank text has fingerprint 0.
    """
    word_offsets = range(parse_positive_int("shingle_words", shingle_words))

    def hash_shingle(start: Column) -> Column:
        return F.xxhash64(
            F.concat_ws(
                " ", *(F.get("words", start + offset) for offset in word_offsets)
            )
        )

    n_shingles = F.greatest(
        F.size("words") - word_offsets[-1], F.least(F.size("words"), F.lit(1))
    )
    fingerprint = make_batched_udf(_majority_bits, "bigint", 2**16)(
        F.transform(index_range(n_shingles), hash_shingle)
    )
    tokenized = documents.select(
        "doc_id", document_key(), split_words("text", SEPARATOR).alias("words")
    )
    return tokenized.select("doc_id", "key", fingerprint.alias("fingerprint"))


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row, including duplicates.

    Each cluster is labelled with its smallest ``doc_id``, or a surrogate id if all are null. Texts are not linked
    by a shared ``doc_id``, so two clusters can have the same label.
    """
    fingerprints = materialize(
        compute_fingerprints(documents, shingle_words).withColumn(
            "key", F.col("key.id")
        )
    )
    return cluster_fingerprints(fingerprints, max_distance).drop("key")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate cluster, preserving all columns."""
    fingerprints = materialize(compute_fingerprints(documents, shingle_words))
    duplicates = cluster_fingerprints(fingerprints, max_distance).filter(
        "key != component_id"
    )
    return deduplicate_by_key(exclude_by_key(documents, duplicates), fingerprints)


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``component_id``, the smallest ``key`` reachable through edges of Hamming distance at most ``max_distance``."""
    if not 0 <= max_distance < _BITS:
        raise ValueError(
            f"max_distance must lie between 0 and {_BITS - 1}, got {max_distance!r}"
        )
    distinct, n_distinct = materialize_with_count(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first_key"))
    )
    clustered = materialize(
        distinct.join(
            _find_components(distinct, n_distinct, max_distance), "fingerprint", "left"
        )
    )
    linked = clustered.filter("component IS NOT NULL")
    component_ids = linked.groupBy("component").agg(
        F.min("first_key").alias("component_id")
    )
    singletons = clustered.filter("component IS NULL").selectExpr(
        "fingerprint", "first_key AS component_id"
    )
    labelled = (
        salted_join(linked, component_ids, ["component"])
        .select(singletons.columns)
        .unionByName(singletons)
    )
    return salted_join(fingerprints, labelled, ["fingerprint"]).select(
        *fingerprints.columns, "component_id"
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    counts = value_lengths(hashes)
    non_empty = np.flatnonzero(counts)
    values = hashes.flatten().to_numpy()
    starts = sizes_to_offsets(counts)[non_empty]
    majority = np.zeros(len(counts), np.int64)
    for bit in range(_BITS):
        votes = np.add.reduceat(values >> bit & 1, starts)
        majority[non_empty] |= (2 * votes > counts[non_empty]).astype(np.int64) << bit
    return pa.array(majority)


def _build_lsh_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build signed bitmasks such that fingerprints within ``max_distance`` are equal under at least one mask."""
    n_blocks = max_distance + 1
    while n_blocks < _BITS and n_fingerprints > BUCKET_ROWS * 2 ** (
        _BITS * (1 - max_distance / n_blocks)
    ):
        n_blocks += 1
    bits = [*(1 << bit for bit in range(_BITS - 1)), -(1 << _BITS - 1)]
    blocks = [sum(bits[start::n_blocks]) for start in range(n_blocks)]
    return [
        sum(selected_blocks)
        for selected_blocks in combinations(blocks, n_blocks - max_distance)
    ]


def _find_components(
    distinct: DataFrame, n_distinct: int, max_distance: int
) -> DataFrame:
    """Return ``fingerprint, component`` for fingerprints with at least one near duplicate."""
    masks = _build_lsh_masks(n_distinct, max_distance)
    bucket_exprs = ", ".join(
        f"xxhash64({mask_index}, fingerprint & {mask}L)"
        for mask_index, mask in enumerate(masks)
    )
    bucketed = distinct.selectExpr(
        "fingerprint", f"explode(array({bucket_exprs})) AS bucket"
    )
    oversized_buckets = find_oversized_keys(bucketed, ["bucket"], CROWD_ROWS)
    slice_expr = (
        f"pmod(xxhash64(bucket, fingerprint), nvl(ceil(count / {CROWD_ROWS}), 1))"
    )
    slices = oversized_buckets.join(bucketed, ["bucket"], "left")
    tiles = slices.selectExpr(
        "fingerprint", f"xxhash64(bucket, {slice_expr}) AS tile", "0Y AS side"
    )
    components = merge_local_components(
        _compare(tiles, n_distinct * len(masks), max_distance), ["fingerprint"]
    )
    if oversized_buckets.is_empty:
        return components

    partial_components = materialize(components.withColumnRenamed("component", "piece"))
    members = oversized_buckets.join(bucketed, ["bucket"], "left_semi").join(
        partial_components, "fingerprint", "left"
    )
    tiles, n_rows = _build_cross_component_tiles(
        materialize(members.withColumn("piece", F.coalesce("piece", "fingerprint")))
    )
    return merge_local_components(
        _compare(tiles, n_rows, max_distance).unionByName(partial_components),
        ["fingerprint"],
    )


def _build_cross_component_tiles(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the tiles that may yield new edges among rows ``fingerprint, bucket, piece``, and their row count.

    A bucket's core is its largest partial component (``piece``). Core slices are numbered after the non-core
    slices and are compared only with those.
    """
    component_sizes = members.groupBy("bucket", "piece").count()
    cores = LookupTable(
        component_sizes.groupBy("bucket").agg(
            F.expr("max_by(piece, struct(count, piece)) AS core"),
            F.expr("max(count) AS n_core"),
            F.expr("sum(count) - max(count) AS n_rest"),
        )
    )
    core_slices, non_core_slices = (
        f"ceil({size} / {SLICE_ROWS})" for size in ("n_core", "n_rest")
    )
    row_count_expr = (
        f"n_rest * ({non_core_slices} + {core_slices}) + n_core * {non_core_slices}"
    )
    slice_expr = f"if(piece = core, {non_core_slices} + pmod(draw, {core_slices}), pmod(draw, {non_core_slices}))"
    tiles = (
        cores.join(members, ["bucket"])
        .filter("n_rest > 0")
        .withColumn("draw", F.xxhash64("fingerprint"))
        .withColumn("own", F.expr(slice_expr))
        .withColumn(
            "mate",
            F.expr(
                f"explode(sequence(0, {non_core_slices} + if(piece = core, 0, {core_slices}) - 1))"
            ),
        )
        .selectExpr(
            "fingerprint",
            "xxhash64(bucket, least(own, mate), greatest(own, mate)) AS tile",
            "tinyint(sign(own - mate)) AS side",
        )
    )
    return tiles, cores.rows.selectExpr(f"sum({row_count_expr})").first()[0]


def _compare(tiles: DataFrame, n_rows: int, max_distance: int) -> DataFrame:
    """Run ``_find_local_components`` on all tiles, batching their ``n_rows`` rows into tasks of about ``SLICE_ROWS``."""
    n_tasks = max(4 * get_shuffle_partitions(tiles), n_rows // SLICE_ROWS)
    tasks = spread(
        tiles.withColumn("task", F.pmod("tile", F.lit(n_tasks))), "task"
    ).groupBy("task")
    return tasks.applyInArrow(
        lambda table: _find_local_components(table, max_distance),
        "fingerprint bigint, piece bigint",
    )


def _find_local_components(table: pa.Table, max_distance: int) -> pa.Table:
    """Map each linked fingerprint to the smallest fingerprint in its connected component within the tile.

    A ``tile`` is either one slice compared with itself (``side`` 0) or two compared with each other (``side`` -1 and 1).
    """
    table = table.sort_by([("tile", "ascending"), ("side", "ascending")])
    fingerprints, tile, side = (
        table[name].to_numpy() for name in ("fingerprint", "tile", "side")
    )
    start = np.searchsorted(tile, tile, "left")
    end = np.searchsorted(tile, tile, "right")
    n_left = sizes_to_offsets(side < 0)
    compare_start = np.select(
        [side < 0, side > 0],
        [start + n_left[end] - n_left[start], end],
        np.arange(len(table)) + 1,
    )
    roots = find_hamming_components(
        fingerprints.view(np.uint64), compare_start, end, max_distance
    )
    min_fingerprints = fingerprints.copy()
    np.minimum.at(min_fingerprints, roots, fingerprints)
    is_linked = np.bincount(roots)[roots] > 1
    members = pa.table(
        {
            "fingerprint": fingerprints[is_linked],
            "piece": min_fingerprints[roots[is_linked]],
        }
    )
    return members.group_by(members.column_names, use_threads=False).aggregate([])

"""Partition documents into evenly sized shards, co-locating linked documents by balanced label propagation.

Based on Ugander and Backstrom (2013). Linked documents are initially distributed evenly. Each iteration uses
a join to count every document's neighbors per shard and proposes a move to the shard that minimizes its cut
edges. Each shard accepts the best candidates that fit its capacity, accounting for outgoing moves. Unlinked
documents are assigned last, to the least loaded shards. Only aggregates are collected to the driver: at most
``GAIN_CLASSES * BINS_PER_QUEUE`` rows per pair of shards.
"""

import heapq
import math
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from outskirts.functions.literals import int_array_lookup
from outskirts.functions.randomness import random_bits, uniform
from outskirts.llm.text import wrap_rows_in_struct
from outskirts.operators.ordering import with_row_index
from outskirts.operators.skew import HotKeys, salted_join
from outskirts.params import DEFAULT_SEED, parse_positive_int
from outskirts.sources.published import publish
from outskirts.workspace import materialize, materialize_with_count

MAX_STEPS = 12

# Propagation has converged when an iteration reduces the edge cut by at most this fraction of all edges.
MIN_PROGRESS = 0.0001

# Move candidates are ranked in classes by gain per byte, then in random bins within a class. Edges to high-degree
# hubs are down-weighted, so groups that fit in a shard are co-located before an oversized group uses up the capacity.
GAIN_CLASSES = 8
BINS_PER_QUEUE = 8

# Number of random bins per shard used to distribute documents evenly.
BINS_PER_SHARD = 256


def build_links_by_key(documents: DataFrame, key: str) -> DataFrame:
    """Build edges ``a, b`` from each document to the lowest id with the same non-null ``key`` (a star, not a clique)."""
    members = documents.select(F.col("doc_id").alias("a"), F.col(key).alias("key"))
    hubs = (
        members.groupBy("key")
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter("b < last")
    )
    return salted_join(members, hubs, ["key"]).filter("a != b").select("a", "b")


def assign_balanced_shards(
    documents: DataFrame,
    links: DataFrame,
    n_shards: int,
    slack: float = 0.0,
    max_steps: int = MAX_STEPS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each row ``doc_id, size, ...`` a ``shard`` and a ``slot``, its consecutive 0-based index there by id.

    ``links`` holds pairs of document ids ``a, b``. No move grows a shard beyond ``1 + slack`` times the mean
    size, so larger groups are split. Allow some slack if nearly all documents have links.

    Null sizes count as 0. Duplicate rows share a shard but get separate slots, as do rows with a null
    ``doc_id``. Links are deduplicated; self-loops and links with a null or unknown endpoint are ignored.
    Existing ``shard`` and ``slot`` columns are overwritten. The input is scanned several times and sorted,
    so drop text columns first.
    """
    n_shards = parse_positive_int("n_shards", n_shards)
    rows = wrap_rows_in_struct(
        documents,
        "doc_id",
        F.coalesce(F.col("size").cast("bigint"), F.lit(0)).alias("size"),
    )
    capacity = math.ceil(
        (rows.agg(F.sum("size")).first()[0] or 0) / n_shards * (1 + slack)
    )
    symmetric_edges = links.filter("a != b").selectExpr(
        "stack(2, a, b, b, a) AS (doc_id, neighbor)"
    )
    edges, n_edges = materialize_with_count(symmetric_edges.distinct())
    degrees = edges.groupBy("doc_id").agg(F.count("*").alias("degree"))
    vertices = materialize(
        rows.join(degrees, "doc_id")
        .groupBy("doc_id", "degree")
        .agg(F.sum("size").alias("size"))
    )

    loads = [0] * n_shards
    assignments = vertices.withColumn(
        "shard", _assign_to_least_loaded(vertices, loads, seed)
    )
    hot_keys = HotKeys(edges, ["neighbor"])
    for step in range(max_steps):
        candidates = _find_move_candidates(
            assignments,
            edges,
            hot_keys,
            [capacity - load for load in loads],
            seed + step,
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("size", "gain")]
        move_bins = candidates.groupBy("shard", "target", "turn").agg(*sum_exprs)
        rank_cutoffs, gain = _compute_move_quotas(move_bins.collect(), loads, capacity)
        if gain:
            moves = candidates.filter(
                F.col("turn") <= int_array_lookup(rank_cutoffs, F.col("target"))
            )
            with_targets = assignments.join(
                moves.select("doc_id", "target"), "doc_id", "left"
            )
            assignments = materialize(
                with_targets.selectExpr(
                    "doc_id", "degree", "size", "nvl(target, shard) AS shard"
                )
            )
        if gain <= MIN_PROGRESS * n_edges / 2:
            break

    rows = materialize(rows.join(assignments.drop("size"), "doc_id", "left"))
    return _with_slots(
        rows.withColumn(
            "shard",
            F.coalesce(
                "shard",
                _assign_to_least_loaded(rows.filter("shard IS NULL"), loads, seed),
            ),
        )
    )


def write_shards(documents: DataFrame, assignments: DataFrame, path: str) -> DataFrame:
    """Publish the documents partitioned by their shard from ``assign_balanced_shards``, and read them back.

    Each shard's files are range-partitioned by ``doc_id``, which preserves slot order. An existing ``shard``
    column is overwritten.
    """
    shards = assignments.select(F.col("doc_id").alias("placed_id"), "shard").distinct()
    rows = wrap_rows_in_struct(documents, "doc_id").join(
        shards, F.col("doc_id").eqNullSafe(F.col("placed_id"))
    )
    sharded_docs = rows.select(
        F.col("row").withField("shard", F.col("shard")).alias("row")
    ).select("row.*")
    return publish(
        sharded_docs.orderBy("shard", "doc_id"), path, partition_by=["shard"]
    )


def _assign_to_least_loaded(df: DataFrame, loads: list[int], seed: int) -> Column:
    """Return a column that assigns rows to shards to balance ``loads``, which is updated in place.

    Greedily assigns the largest remaining bin to the least loaded shard. Bin sizes are deliberately skewed,
    so that small bins remain to even out the shards regardless of table size.
    """
    n_bins = BINS_PER_SHARD * len(loads)
    bin_col = F.floor(F.cbrt(uniform("lot", "doc_id", seed)) * n_bins)
    shard_by_bin = [0] * (n_bins + 1)
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for bin_id, size in sorted(
        df.groupBy(bin_col).sum("size").collect(), key=lambda row: (-row[1], row[0])
    ):
        shard = shard_by_bin[bin_id] = load_heap[0][1]
        loads[shard] += size
        heapq.heapreplace(load_heap, (loads[shard], shard))
    return int_array_lookup(shard_by_bin, bin_col).cast("int")


def _find_move_candidates(
    assignments: DataFrame,
    edges: DataFrame,
    hot_keys: HotKeys,
    free_capacity: list[int],
    seed: int,
) -> DataFrame:
    """Return ``doc_id, size, shard, target, gain, turn`` for moves that would reduce the edge cut by ``gain``."""
    neighbors = hot_keys.join(
        edges, assignments.selectExpr("doc_id AS neighbor", "shard AS target", "degree")
    )
    neighbor_counts = neighbors.groupBy("doc_id", "target").agg(
        F.count("*").alias("count"), F.min("degree").alias("crowd")
    )
    best_target = F.max(
        F.struct(
            "count",
            int_array_lookup(free_capacity, F.col("target")).alias("room"),
            "target",
            "crowd",
        )
    )
    priority = F.struct(
        F.expr("size <= best.room AS fits"),
        F.expr("gain / degree AS share"),
        random_bits("move", "doc_id", seed),
    )
    proposed_moves = materialize(
        neighbor_counts.join(assignments, "doc_id")
        .groupBy("doc_id", "degree", "size", "shard")
        .agg(
            best_target.alias("best"),
            F.expr("sum(if(target = shard, count, 0)) AS at_home"),
        )
        .withColumn("gain", F.expr("best.count - at_home"))
        .filter("gain > 0")
        .select(
            "doc_id",
            "size",
            "shard",
            "best.target",
            "best.crowd",
            "gain",
            priority.alias("urgency"),
        )
    )
    # Neighbors moving to each other's shards would only swap places, so defer the lower-priority move.
    neighbor_moves = hot_keys.join(
        edges,
        proposed_moves.selectExpr("doc_id AS neighbor", "target AS shard", "urgency"),
    )
    incoming_priorities = neighbor_moves.groupBy("doc_id", "shard").agg(
        F.max("urgency").alias("visitor")
    )
    candidates = proposed_moves.join(
        incoming_priorities, ["doc_id", "shard"], "left"
    ).filter("visitor IS NULL OR visitor < urgency")
    gain_class = F.expr(
        f"least(floor(log(8, 1 + size / gain * crowd)), {GAIN_CLASSES - 1})"
    )
    bin_col = gain_class * BINS_PER_QUEUE + F.pmod(
        random_bits("queue", "doc_id", seed), F.lit(BINS_PER_QUEUE)
    )
    return candidates.select(
        "doc_id",
        "size",
        "shard",
        "target",
        "gain",
        (bin_col * len(free_capacity) + F.col("shard")).alias("turn"),
    )


def _compute_move_quotas(
    move_bins: list[Row], loads: list[int], capacity: int
) -> tuple[list[int], int]:
    """Return the last rank (``turn``) each shard accepts and the total gain. Updates ``loads`` in place.

    Starts by accepting all moves. Shards over capacity then roll back their last accepted moves, which may
    overload the source shards. This always terminates, in the worst case with every move rolled back.
    """
    limits = [max(capacity, load) for load in loads]
    accepted = defaultdict(list)
    for move_bin in sorted(move_bins, key=lambda move_bin: move_bin.turn):
        accepted[move_bin.target].append(move_bin)
        loads[move_bin.shard] -= move_bin.size
        loads[move_bin.target] += move_bin.size
    shards_to_check = set(accepted)
    while shards_to_check:
        shard = shards_to_check.pop()
        while loads[shard] > limits[shard]:
            move_bin = accepted[shard].pop()
            loads[shard] -= move_bin.size
            loads[move_bin.shard] += move_bin.size
            shards_to_check.add(move_bin.shard)
    rank_cutoffs = [
        accepted[shard][-1].turn if accepted[shard] else -1
        for shard in range(len(loads))
    ]
    return rank_cutoffs, sum(
        move_bin.gain for bins in accepted.values() for move_bin in bins
    )


def _with_slots(df: DataFrame) -> DataFrame:
    """Number each shard's rows with a range-partitioned sort, since a whole shard is too large for one task."""
    counts = dict(df.groupBy("shard").count().collect())
    shard_offsets = list(
        accumulate(
            (counts.get(shard, 0) for shard in range(max(counts, default=0))), initial=0
        )
    )
    indexed, _ = with_row_index(df, ["shard", "doc_id"], "place")
    slot = F.col("place") - int_array_lookup(shard_offsets, F.col("shard"))
    updated_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    )
    return indexed.withColumn("row", updated_row).select("row.*")

"""Samples and sketches of an item stream whose state size does not grow with the stream.

Streams have a unique ``seq`` and an ``item``; rows with a null item are skipped. Every summary can be
merged with a micro-batch by ordinary aggregation, so a hot key does not need a dedicated task.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outskirts.operators.frequent import find_frequent_items_and_total
from outskirts.operators.sampling import (
    update_sticky_table,
    merge_samples,
    uniform_sample,
)
from outskirts.params import DEFAULT_SEED, parse_positive_int, validate_fraction
from outskirts.streaming.job import OutOfOrderError, StreamJob


class _ItemJob(StreamJob):
    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("seq", "item").filter("item IS NOT NULL")


class ReservoirJob(_ItemJob):
    """Maintains a uniform sample of ``size`` occurrences in ``sample``, independent of micro-batch boundaries."""

    def __init__(
        self, spark: SparkSession, folder: str, size: int, seed: int = DEFAULT_SEED
    ):
        super().__init__(spark, folder, size=size, seed=seed)
        self._size = parse_positive_int("size", size)
        self._seed = seed
        self.sample = self._table("sample", "seq bigint, item string")

    def absorb(self, batch: DataFrame, version: int) -> None:
        combined_samples = uniform_sample(batch, self._size, seed=self._seed).union(
            self.sample.read(version - 1)
        )
        self.sample.replace(
            merge_samples(combined_samples, self._size, seed=self._seed), version
        )


class StickyJob(_ItemJob):
    """Maintains a sticky-sampling table in ``tracked``. Batches must arrive in ``seq`` order."""

    def __init__(
        self, spark: SparkSession, folder: str, rate: float, seed: int = DEFAULT_SEED
    ):
        super().__init__(spark, folder, rate=rate, seed=seed)
        self._rate = validate_fraction("rate", rate)
        self._seed = seed
        self.tracked = self._table(
            "tracked", "item string, admitted_seq bigint, est_count bigint"
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        prev_max_seq = self.tracked.mark(as_of=version - 1, default=-(2**63) - 1)
        min_seq, max_seq = batch.agg(F.min("seq"), F.max("seq")).first()
        if min_seq is not None and min_seq <= prev_max_seq:
            raise OutOfOrderError(f"seq {min_seq} arrived after seq {prev_max_seq}")
        table = update_sticky_table(
            self.tracked.read(version - 1), batch, self._rate, self._seed
        )
        self.tracked.replace(
            table, version, mark=prev_max_seq if max_seq is None else max_seq
        )


class HeavyHittersJob(_ItemJob):
    """Writes the frequent items seen so far to ``frequent``, without knowing the stream length in advance.

    The state is a mergeable Misra-Gries summary (Agarwal et al., 2012) of ``4 / epsilon`` counters: add
    the batch counts, keep the top counters, and subtract the largest evicted count from each. Items with a
    batch frequency below ``epsilon / 4`` are skipped. Each step undercounts by at most that fraction of the
    stream, so every item with frequency at least ``phi`` is reported, and none below ``phi - epsilon``.
    """

    def __init__(self, spark: SparkSession, folder: str, phi: float, epsilon: float):
        super().__init__(spark, folder, epsilon=epsilon)
        if not 0 < epsilon < validate_fraction("phi", phi):
            raise ValueError(
                f"need 0 < epsilon < phi, got epsilon={epsilon}, phi={phi}"
            )
        self._counted_share = epsilon / 4
        self._n_counters = math.ceil(4 / epsilon)
        self._reported_share = phi - epsilon / 2
        self.counters = self._table("counters", "item string, est_count bigint")
        self.frequent = self._table(
            "frequent", "item string, est_count bigint, n_total bigint"
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        batch_counts, n_batch_rows = find_frequent_items_and_total(
            batch, self._counted_share
        )
        n_total = self.counters.mark(as_of=version - 1) + n_batch_rows
        top_counters = (
            self.counters.read(version - 1)
            .union(batch_counts)
            .groupBy("item")
            .agg(F.sum("est_count").alias("est_count"))
            .orderBy(F.desc("est_count"), "item")
            .limit(self._n_counters + 1)
        )
        window = Window.partitionBy()
        decrement = F.when(
            F.count("*").over(window) > self._n_counters,
            F.min("est_count").over(window),
        ).otherwise(0)
        decremented = top_counters.withColumn(
            "est_count", F.col("est_count") - decrement
        ).filter("est_count > 0")
        self.counters.replace(decremented, version, mark=n_total)
        frequent = self.counters.read(version).filter(
            F.col("est_count") >= self._reported_share * n_total
        )
        self.frequent.replace(
            frequent.withColumn("n_total", F.lit(n_total).cast("bigint")), version
        )

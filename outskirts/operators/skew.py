"""Skew-resistant joins and per-group limits for data in which a few keys hold most of the rows."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from outskirts.functions.literals import int_array_lookup
from outskirts.workspace import materialize_with_metrics

# Rows are counted per hash bucket, so the statistics have a fixed size regardless of key cardinality.
BUCKETS_PER_PARTITION = 16
MAX_BUCKETS = 65_536

# A bucket is salted once it exceeds both HOT_FACTOR times the average bucket size and MIN_SHARD_ROWS rows.
HOT_FACTOR = 4
MIN_SHARD_ROWS = 1_000

MAX_BROADCAST_BYTES = 32 * 2**20


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into the full number of shuffle partitions, for compute-heavy stages.

    Adaptive query execution coalesces partitions by input size and would give such a stage too few tasks.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def _with_salt(
    large_df: DataFrame, other_df: DataFrame, n_shards: Column
) -> tuple[DataFrame, DataFrame]:
    """Assign each row of ``large_df`` to one shard of its key, and replicate ``other_df`` rows to all of them."""
    # Hashing the partition id lets duplicate rows land in different shards.
    salt = F.xxhash64(*large_df.columns, F.spark_partition_id())
    all_shards = F.explode(F.sequence(F.lit(0), n_shards - 1))
    return large_df.withColumn("_shard", F.pmod(salt, n_shards)), other_df.withColumn(
        "_shard", all_shards
    )


class HotKeys:
    """Join key statistics that determine how many shards each key is salted into.

    Computing them takes one scan of the key columns, and they can be reused for joins on subsets of the table.
    The scan is skipped if Spark can broadcast either side, unless the join is ``heavy``, meaning that it is
    expensive relative to its input size.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], *, heavy: bool = False):
        self.keys = list(keys)
        self._heavy = heavy
        self._rows = df

    @cached_property
    def _n_shards(self) -> Column | None:
        """The shard count for each row's key, or None if no key needs salting."""
        df = self._rows
        n_buckets = min(BUCKETS_PER_PARTITION * get_shuffle_partitions(df), MAX_BUCKETS)
        typed_keys = [F.col(key).cast(df.schema[key].dataType) for key in self.keys]
        bucket = F.pmod(F.xxhash64(*typed_keys), F.lit(n_buckets))
        bucket_sizes = dict(df.groupBy(bucket).count().collect())
        rows_per_shard = max(
            MIN_SHARD_ROWS, HOT_FACTOR * sum(bucket_sizes.values()) / n_buckets
        )
        shard_counts = [
            math.ceil(bucket_sizes.get(bucket_id, 1) / rows_per_shard)
            for bucket_id in range(n_buckets)
        ]
        return int_array_lookup(shard_counts, bucket) if max(shard_counts) > 1 else None

    def split(
        self, large_df: DataFrame, other_df: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Salt both sides if needed, and return them with the join keys to use."""
        can_broadcast = not self._heavy and (
            _is_broadcastable(large_df) or _is_broadcastable(other_df)
        )
        if can_broadcast or self._n_shards is None:
            return large_df, other_df, self.keys
        return *_with_salt(large_df, other_df, self._n_shards), [*self.keys, "_shard"]

    def join(
        self,
        large_df: DataFrame,
        other_df: DataFrame,
        how: str = "inner",
        condition: Column | None = None,
    ) -> DataFrame:
        """Join on the keys and ``condition``; ``how`` is inner, left, left_semi or left_anti."""
        large_df, other_df, keys = self.split(large_df, other_df)
        if self._heavy:
            large_df = spread(large_df, *keys)
            other_df = spread(other_df, *keys).hint("merge")
        aliases = {key: f"_twin_{key}" for key in keys}
        on = F.expr(" AND ".join(f"{key} = {alias}" for key, alias in aliases.items()))
        joined = large_df.join(
            other_df.withColumnsRenamed(aliases),
            on if condition is None else on & condition,
            how,
        )
        return joined.drop("_shard", *aliases.values())


def salted_join(
    large_df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, salting the hot keys of ``large_df``, which is read twice. See ``HotKeys``."""
    return HotKeys(large_df, keys).join(large_df, other_df, how)


class LookupTable:
    """A typically small table, materialized once and measured to choose a join strategy.

    It is broadcast up to ``MAX_BROADCAST_BYTES`` and falls back to ``salted_join`` above that size.
    """

    def __init__(self, df: DataFrame):
        size_exprs = [
            (
                "16L"
                if isinstance(field.dataType, NumericType)
                else f"16L + nvl(octet_length(string({field.name})), 0)"
            )
            for field in df.schema
        ]
        self.rows, metrics = materialize_with_metrics(
            df, n_bytes=F.sum(F.expr(" + ".join(size_exprs)))
        )
        self._n_bytes = metrics["n_bytes"] or 0

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self._n_bytes == 0

    def join(
        self,
        large_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        *,
        unique: bool = False,
    ) -> DataFrame:
        """Join ``large_df`` (left) with this table. Skip skew detection if this table's keys are ``unique``."""
        if self._n_bytes <= MAX_BROADCAST_BYTES:
            return large_df.join(F.broadcast(self.rows), list(keys), how)
        return (
            large_df.join(self.rows, list(keys), how)
            if unique
            else salted_join(large_df, self.rows, keys, how)
        )


def lookup_join(
    large_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``large_df`` with ``lookup_df`` through a single-use ``LookupTable``."""
    return LookupTable(lookup_df).join(large_df, keys, how)


def find_oversized_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> LookupTable:
    """Return the keys that have more than ``max_rows`` rows, with their ``count``."""
    return LookupTable(df.groupBy(*keys).count().filter(F.col("count") > max_rows))


def salt_large_groups(
    large_df: DataFrame, other_df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt like ``HotKeys.split``, but cap shards at about ``max_rows``, for groups that must fit in memory."""
    oversized = find_oversized_keys(large_df, keys, max_rows)
    if oversized.is_empty:
        return large_df, other_df, list(keys)
    n_shards = F.expr(f"coalesce(ceil(count / {max_rows}), 1)")
    large_df, other_df = _with_salt(
        oversized.join(large_df, keys, "left"),
        oversized.join(other_df, keys, "left"),
        n_shards,
    )
    return large_df.drop("count"), other_df.drop("count"), [*keys, "_shard"]


def salt_both_sides(
    left: DataFrame, right: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Apply ``salt_large_groups`` in both directions, so neither side exceeds about ``max_rows`` per group."""
    left, right, keys = salt_large_groups(left, right, keys, max_rows)
    left, right = (
        df.withColumnRenamed("_shard", "_left_shard") for df in (left, right)
    )
    right, left, keys = salt_large_groups(
        right,
        left,
        ["_left_shard" if key == "_shard" else key for key in keys],
        max_rows,
    )
    return left, right, keys


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark pushes a small limit into each map task before the shuffle, so no task receives an entire skewed
    group. For limits above Spark's threshold, a salted first pass has the same effect.
    """

    def rank_and_limit(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= limit
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = df.withColumn(
            "_salt", F.spark_partition_id() % get_shuffle_partitions(df)
        )
        df = rank_and_limit(salted, [*keys, "_salt"]).drop("_salt", rank_col)
    return rank_and_limit(df, keys)

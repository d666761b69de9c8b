"""Global row indexes and order statistics, computed without moving all rows to a single partition."""

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outskirts.functions.literals import int_array_lookup
from outskirts.workspace import materialize

# Each selection pass narrows the range of a target value by this many bits.
RADIX_BITS = 12

# monotonically_increasing_id stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33


def with_row_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    index_col: str,
    weight: str | None = None,
) -> tuple[DataFrame, int]:
    """Add ``index_col`` with the number of preceding rows in ``order_by`` order; also return the total count.

    If ``weight`` is given, sum that column instead of counting rows. ``order_by`` should be unique, which
    also avoids skew in the sort. Only one total per sorted partition is collected to the driver.
    """
    ordered = materialize(
        df.orderBy(*order_by).withColumn("_slot", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_slot", _ROW_BITS)
    totals = dict(
        ordered.groupBy(partition_id)
        .agg(F.sum(weight) if weight else F.count("*"))
        .collect()
    )
    offsets = [
        0,
        *accumulate(
            totals.get(partition, 0) for partition in range(max(totals, default=0) + 1)
        ),
    ]
    if weight:
        local_index = F.sum(weight).over(
            Window.partitionBy(partition_id).orderBy("_slot")
        ) - F.col(weight)
    else:
        local_index = F.col("_slot") % 2**_ROW_BITS
    return (
        ordered.withColumn(
            index_col, int_array_lookup(offsets, partition_id) + local_index
        ).drop("_slot"),
        offsets[-1],
    )


class RankSelector:
    """Computes exact order statistics of a bigint column using a few fixed-size histograms instead of a sort."""

    def __init__(self, df: DataFrame, column: str):
        self._values = df.select(F.col(column).alias("value")).filter(
            "value IS NOT NULL"
        )
        summary = self._values.selectExpr(
            "count(*)", "min(value)", "max(value)"
        ).first()
        self.n_rows, self._lowest, self._highest = summary

    def values_at(self, ranks: Iterable[int]) -> dict[int, int]:
        """Map each requested rank, between 1 and ``n_rows``, to the value at that rank in ascending order."""
        rank_in_range = {rank: rank for rank in ranks}
        if not all(1 <= rank <= self.n_rows for rank in rank_in_range):
            raise ValueError(
                f"ranks must lie between 1 and {self.n_rows}, got {list(rank_in_range)}"
            )
        ranges = dict.fromkeys(rank_in_range, (self._lowest, self._highest))
        while unresolved := {
            rank: (low, high) for rank, (low, high) in ranges.items() if low < high
        }:
            max_width = max(high - low for low, high in unresolved.values())
            shift = max(0, max_width.bit_length() - RADIX_BITS)
            histogram = self._histogram(unresolved.values(), shift)
            for rank, (low, high) in unresolved.items():
                buckets = [bucket for bucket in histogram if low <= bucket.low <= high]
                cumulative_counts = list(
                    accumulate(bucket.n_rows for bucket in buckets)
                )
                bucket_idx = bisect_left(cumulative_counts, rank_in_range[rank])
                rank_in_range[rank] -= (
                    cumulative_counts[bucket_idx] - buckets[bucket_idx].n_rows
                )
                ranges[rank] = (buckets[bucket_idx].low, buckets[bucket_idx].high)
        return {rank: low for rank, (low, _) in ranges.items()}

    def _histogram(self, ranges: Iterable[tuple[int, int]], shift: int) -> list:
        predicate = " OR ".join(
            f"value BETWEEN {low}L AND {high}L" for low, high in ranges
        )
        buckets = (
            self._values.filter(predicate)
            .groupBy(F.shiftright("value", shift))
            .agg(
                F.min("value").alias("low"),
                F.max("value").alias("high"),
                F.count("*").alias("n_rows"),
            )
        )
        return sorted(buckets.collect())

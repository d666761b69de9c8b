"""Exact item counts and frequent items for a table of occurrences with a non-null ``item``.

An item is frequent if its count is at least ``phi`` times the total, compared in double precision.
To avoid shuffling the long tail, a first pass counts hash buckets, and only items in buckets that
reach the threshold are counted individually (the PCY algorithm; Park, Chen and Yu, 1995).
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outskirts.functions.items import classify_item_format, numeric_sort_keys
from outskirts.functions.literals import aggregate_rows
from outskirts.operators.ordering import RankSelector, with_row_index
from outskirts.operators.skew import LookupTable
from outskirts.params import validate_fraction

# With this many buckets per possible frequent item, under 1/32 of the tail collides with a frequent item.
BUCKETS_PER_ITEM = 32
MAX_BUCKETS = 2**18

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def count_items(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``item, n_occurrences`` for each distinct item, optionally per group."""
    return items.groupBy(*by, "item").agg(F.count("*").alias("n_occurrences"))


def take_first_items(
    items: DataFrame, n: int | None = None, percent: int = 100
) -> DataFrame:
    """Return the first ``n`` rows by ``seq`` (``percent`` % if ``n`` is None), with a zero-based ``stream_index``."""
    indexed, n_total = with_row_index(items, ["seq"], "stream_index")
    return indexed.where(
        F.col("stream_index") < (n_total * percent // 100 if n is None else n)
    )


def with_item_rank(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each item's rank in numeric order as ``place``. Assumes a small report of about ``1 / phi`` rows."""
    return report.withColumn(
        "place",
        F.row_number().over(Window.partitionBy(*by).orderBy(*numeric_sort_keys())),
    )


def _bucket_sql(phi: float) -> str:
    return f"pmod(xxhash64(item), {min(math.ceil(BUCKETS_PER_ITEM / validate_fraction('phi', phi)), MAX_BUCKETS)})"


def _in_buckets(phi: float, buckets: Iterable[int]) -> Column:
    return F.expr(f"{_bucket_sql(phi)} IN ({', '.join(map(str, [-1, *buckets]))})")


def frequent_items(items: DataFrame, phi: float) -> DataFrame:
    """Return ``item, n_occurrences`` for the exact set of frequent items."""
    return find_frequent_items_and_total(items, phi)[0]


def find_frequent_items_and_total(
    items: DataFrame, phi: float
) -> tuple[DataFrame, int]:
    """Return the frequent items and the total occurrence count, which is a by-product of the first pass."""
    bucket_counts = (
        items.groupBy(F.expr(_bucket_sql(phi)).alias("bucket"))
        .count()
        .toArrow()
        .to_pandas()
    )
    n = int(bucket_counts["count"].sum())
    candidates = items.where(
        _in_buckets(phi, bucket_counts["bucket"][bucket_counts["count"] >= phi * n])
    )
    return count_items(candidates).where(F.col("n_occurrences") >= phi * n), n


def count_candidates(
    items: DataFrame, phi: float, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Count, in every group, the items that may be frequent in any group.

    Returns ``(counts, groups)``. Both include the group's ``n_total``, and ``counts`` also has
    ``item, n_occurrences, is_frequent``.
    """
    bucket_counts = items.groupBy(*by, F.expr(_bucket_sql(phi)).alias("bucket")).count()
    groups = LookupTable(
        bucket_counts.groupBy(*by)
        .agg(
            F.sum("count").alias("n_total"),
            F.collect_list(F.struct("bucket", "count")).alias("loads"),
        )
        .selectExpr(
            *by,
            "n_total",
            f"filter(loads, load -> load.count >= {phi!r}d * n_total).bucket AS heavy",
        )
    )
    frequent_buckets = [
        row[0] for row in groups.rows.select(F.explode("heavy")).distinct().collect()
    ]
    counts = groups.join(
        count_items(items.where(_in_buckets(phi, frequent_buckets)), by), by
    ).drop("heavy")
    is_frequent = F.col("n_occurrences") >= F.col("n_total") * float(phi)
    return counts.withColumn("is_frequent", is_frequent), groups.rows.drop("heavy")


def find_frequent_items_by(
    items: DataFrame, phi: float, by: Sequence[str]
) -> DataFrame:
    """Return ``item, n_occurrences, n_total, frequent_overall`` for the frequent items in each group."""
    counts, groups = count_candidates(items, phi, by)
    item_total = F.sum("n_occurrences").over(Window.partitionBy("item"))
    flagged = counts.withColumn(
        "frequent_overall",
        item_total >= groups.agg(F.sum("n_total")).scalar() * float(phi),
    )
    return flagged.where("is_frequent").drop("is_frequent")


def compute_daily_changes(items: DataFrame, phi: float) -> DataFrame:
    """Compute day-over-day changes for items that are frequent on a date or the previous day.

    Returns ``log_date, item, n_occurrences, n_day_before, trend``, where ``trend`` is ``steady``,
    ``new`` or ``gone``. Dates with no occurrences are omitted.
    """
    counts, dates = count_candidates(items, phi, ["log_date"])
    stacked_counts = counts.selectExpr(
        "item",
        """stack(2, log_date, n_occurrences, is_frequent, 0L, false,
                    log_date + 1, 0L, false, n_occurrences, is_frequent)
           AS (log_date, n_today, today, n_before, before)""",
    )
    return (
        stacked_counts.groupBy("log_date", "item")
        .agg(
            F.sum("n_today").alias("n_occurrences"),
            F.sum("n_before").alias("n_day_before"),
            F.when(F.bool_or("today") & F.bool_or("before"), "steady")
            .when(F.bool_or("today"), "new")
            .when(F.bool_or("before"), "gone")
            .alias("trend"),
        )
        .where("trend IS NOT NULL")
        .join(dates, "log_date", "left_semi")
    )


def sweep_thresholds(
    items: DataFrame, prefix_percents: Sequence[int], phi_permilles: Sequence[int]
) -> DataFrame:
    """Return ``n, n_distinct, n_frequent, n_confirmed`` for each log prefix (in ``seq`` order) and threshold.

    ``n_confirmed`` counts the items that are frequent in both the prefix and the full log. Prefix
    boundaries are ``seq`` values found by rank selection, so one aggregation by item covers all combinations.
    """
    selector = RankSelector(items, "seq")
    sizes = {percent: selector.n_rows * percent // 100 for percent in prefix_percents}
    last_seq = selector.values_at(n for n in sizes.values() if 0 < n < selector.n_rows)
    predicates = {
        percent: f"seq <= {last_seq[n]}L" if n in last_seq else str(n > 0)
        for percent, n in sizes.items()
    }
    counts = items.groupBy("item").agg(
        F.count("*").alias("in_all"),
        *(
            F.expr(f"count_if({predicate}) AS in_{percent}")
            for percent, predicate in predicates.items()
        ),
    )

    def build_metric_exprs(percent: int, permille: int) -> dict[str, object]:
        phi, count_col = permille / 1000, f"in_{percent}"
        is_frequent = f"{count_col} > 0 AND {count_col} >= {phi * sizes[percent]!r}d"
        return {
            "prefix_percent": percent,
            "phi_permille": permille,
            "n": f"{sizes[percent]}L",
            "n_distinct": f"count_if({count_col} > 0)",
            "n_frequent": f"count_if({is_frequent})",
            "n_confirmed": f"count_if({is_frequent} AND in_all >= {phi * selector.n_rows!r}d)",
        }

    return aggregate_rows(
        counts,
        (
            build_metric_exprs(percent, permille)
            for percent in sizes
            for permille in phi_permilles
        ),
    )


def audit_items(log: DataFrame, by: Sequence[str]) -> DataFrame:
    """Profile item formats, returning ``form, n_rows, n_items, first_seq`` per group.

    ``log`` may contain null items. Rows are pre-aggregated by item, so each distinct value is
    classified only once per group.
    """
    item_counts = log.groupBy(*by, "item").agg(
        F.count("*").alias("n_rows"), F.min("seq").alias("first_seq")
    )
    return item_counts.groupBy(*by, classify_item_format().alias("form")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("item").alias("n_items"),
        F.min("first_seq").alias("first_seq"),
    )


def estimate_distinct(items: DataFrame, by: str) -> DataFrame:
    """Return ``is_total, n_occurrences, est_distinct`` for each value of ``by``, plus a grand total row.

    The total merges the per-group HyperLogLog sketches, so the items are read once and never shuffled.
    """
    # Items are hashed first because the sketch would skip the empty string.
    sketches = items.groupBy(by).agg(
        F.count("*").alias("n_occurrences"),
        F.hll_sketch_agg(F.xxhash64("item"), SKETCH_BITS).alias("sketch"),
    )
    total = sketches.selectExpr(
        "coalesce(sum(n_occurrences), 0) AS n_occurrences",
        "hll_union_agg(sketch) AS sketch",
        "true AS is_total",
    )
    combined = sketches.withColumn("is_total", F.lit(False)).unionByName(
        total, allowMissingColumns=True
    )
    return combined.withColumn("est_distinct", F.hll_sketch_estimate("sketch")).drop(
        "sketch"
    )

"""Reservoir and sticky sampling (Vitter, 1985; Manku and Motwani, 2002) as set operations.

Both are usually described as sequential stream algorithms. Here each occurrence gets a seeded random number
derived from its unique key, which gives the same distributions in parallel: the reservoir consists of the rows
with the lowest numbers, and an item is admitted at its first occurrence whose number is below the rate.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.functions.literals import explode_values
from outskirts.functions.randomness import uniform
from outskirts.operators.skew import top_n_per_group, lookup_join
from outskirts.params import DEFAULT_SEED, parse_positive_int


def _priority(key: str, seed: int) -> Column:
    return uniform("reservoir", key, seed)


def _oversample_size(size: int) -> float:
    """Return a row count ten standard deviations above ``size``, so the priority cutoff retains the full sample."""
    return size + 10 * math.sqrt(parse_positive_int("size", size)) + 100


def merge_samples(
    samples: DataFrame, size: int, key: str = "seq", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample of a table from the union of its partial samples, which must share size and seed."""
    return samples.orderBy(_priority(key, seed), key).limit(
        parse_positive_int("size", size)
    )


def uniform_sample(
    df: DataFrame,
    size: int,
    n_rows: int | None = None,
    key: str = "seq",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    The row count, passed as ``n_rows`` or computed here, gives a priority cutoff that lets tasks prefilter
    rows, so the final task receives about ``size`` rows in total rather than that many per task. The
    cutoff changes the sample with a probability below 1e-20.
    """
    n_rows = df.count() if n_rows is None else n_rows
    cutoff = _oversample_size(size) / max(n_rows, 1)
    return merge_samples(df.filter(_priority(key, seed) < cutoff), size, key, seed)


def sample_per_group(
    df: DataFrame,
    size: int,
    by: Sequence[str],
    key: str = "seq",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a uniform sample of each group, with the group's full row count as ``n_occurrences``."""
    totals = df.groupBy(*by).agg(F.count("*").alias("n_occurrences"))
    cutoff = _oversample_size(size) / F.col("n_occurrences")
    candidates = lookup_join(df, totals, by).filter(_priority(key, seed) < cutoff)
    return top_n_per_group(candidates, by, [_priority(key, seed), key], size).drop(
        "place"
    )


def find_sticky_admissions(
    items: DataFrame, rates: Sequence[float], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``rate, item, admitted_seq``: the first sampled occurrence of each item at each admission rate."""
    draw = uniform("sticky", "seq", seed)
    candidates = items.filter(draw < max(rates)).withColumn(
        "rate", explode_values(sorted(set(rates)))
    )
    return (
        candidates.filter(draw < F.col("rate"))
        .groupBy("rate", "item")
        .agg(F.min("seq").alias("admitted_seq"))
    )


def count_from_admission(items: DataFrame, admitted: DataFrame) -> DataFrame:
    """Add ``est_count`` since admission and the true ``n_occurrences`` to ``admitted`` items found in ``items``."""
    return (
        lookup_join(items.select("item", "seq"), admitted, ["item"])
        .groupBy(*admitted.columns)
        .agg(
            F.expr("count_if(seq >= admitted_seq) AS est_count"),
            F.count("*").alias("n_occurrences"),
        )
    )


def build_sticky_table(
    items: DataFrame, rate: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``item, admitted_seq, est_count, n_occurrences`` for the items tracked by sticky sampling."""
    return count_from_admission(
        items, find_sticky_admissions(items, [rate], seed).drop("rate")
    )


def update_sticky_table(
    table: DataFrame, items: DataFrame, rate: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Merge new ``items``, which must have higher ``seq`` values, into the ``item, admitted_seq, est_count`` table."""
    admissions = (
        find_sticky_admissions(items, [rate], seed)
        .drop("rate")
        .unionByName(table.drop("est_count"))
    )
    tracked = admissions.groupBy("item").agg(
        F.min("admitted_seq").alias("admitted_seq")
    )
    counts = (
        count_from_admission(items, tracked).drop("n_occurrences").unionByName(table)
    )
    return counts.groupBy("item", "admitted_seq").agg(
        F.sum("est_count").alias("est_count")
    )

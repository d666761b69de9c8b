"""Sampling-based frequent item estimation and comparison against exact results.

Input DataFrames have one row per occurrence, with a unique ``seq`` and a non-null ``item``.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.functions.literals import aggregate_rows
from outskirts.operators.frequent import count_items
from outskirts.operators.sampling import (
    count_from_admission,
    find_sticky_admissions,
    build_sticky_table,
    uniform_sample,
)
from outskirts.operators.skew import lookup_join
from outskirts.params import DEFAULT_SEED, Frequency
from outskirts.workspace import materialize_with_metrics


def estimate_with_reservoir(
    items: DataFrame, frequency: Frequency, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``item, n_sampled, is_frequent`` for each distinct item in a reservoir sample of size ``1 / phi``."""
    n = items.count()
    sample = uniform_sample(
        items.select("seq", "item"), frequency.reservoir_size, n, seed=seed
    )
    sample_counts = sample.groupBy("item").agg(F.count("*").alias("n_sampled"))
    occurrences = lookup_join(items.select("item"), sample_counts, ["item"])
    return occurrences.groupBy("item", "n_sampled").agg(
        (F.count("*") >= frequency.phi * n).alias("is_frequent")
    )


def estimate_with_sticky_sampling(
    items: DataFrame, frequency: Frequency, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``item, est_count, n_occurrences, is_frequent`` for each item reported by sticky sampling."""
    n = items.count()
    return (
        build_sticky_table(items, frequency.admission_rate(n), seed)
        .filter(F.col("est_count") >= frequency.lowest_reported_share * n)
        .withColumn("is_frequent", F.col("n_occurrences") >= frequency.phi * n)
        .drop("admitted_seq")
    )


class MethodComparison:
    """Compares exact counting, reservoir sampling and sticky sampling on the same ``n`` occurrences."""

    def __init__(
        self,
        items: DataFrame,
        reservoir: DataFrame,
        sticky: DataFrame,
        n: int,
        frequency: Frequency,
    ):
        entries = (
            count_items(items)
            .unionByName(
                reservoir.selectExpr("item", "true AS sampled"),
                allowMissingColumns=True,
            )
            .unionByName(sticky.select("item", "est_count"), allowMissingColumns=True)
        )
        method = (
            F.when(F.col("n_occurrences") >= frequency.phi * n, "exact")
            .when(F.col("sampled"), "reservoir")
            .when(F.col("est_count") >= frequency.lowest_reported_share * n, "sticky")
        )
        # Unreported entries are aggregated into one row, which still counts toward the structure sizes.
        counts, sizes = materialize_with_metrics(
            entries.groupBy(
                method.alias("method"),
                F.when(method.isNotNull(), F.col("item")).alias("item"),
            ).agg(
                F.count("n_occurrences").alias("n_exact"),
                F.count("est_count").alias("n_sticky"),
            ),
            exact=F.expr("coalesce(sum(n_exact), 0)"),
            sticky=F.expr("coalesce(sum(n_sticky), 0)"),
        )
        self._reports = counts.filter("method IS NOT NULL").select("method", "item")
        self._sizes = {
            "exact": sizes["exact"],
            "reservoir": frequency.reservoir_size,
            "sticky": sizes["sticky"],
        }

    @classmethod
    def of_table(
        cls, items: DataFrame, frequency: Frequency, seed: int = DEFAULT_SEED
    ) -> "MethodComparison":
        """Run all three methods on a table of occurrences."""
        items = items.select("seq", "item")
        n = items.count()
        reservoir = uniform_sample(items, frequency.reservoir_size, n, seed=seed)
        return cls(
            items,
            reservoir,
            build_sticky_table(items, frequency.admission_rate(n), seed),
            n,
            frequency,
        )

    def _methods_by_item(self) -> DataFrame:
        methods = self._reports.groupBy("item").agg(
            F.collect_list("method").alias("methods")
        )
        return methods.withColumn("is_frequent", F.array_contains("methods", "exact"))

    def labeled_items(self) -> DataFrame:
        """Return ``method, item, is_frequent, structure_size``, with one row per method and reported item."""
        size_entries = ", ".join(
            f"'{method}', {size}L" for method, size in self._sizes.items()
        )
        labeled = self._methods_by_item().select(
            F.explode("methods").alias("method"), "item", "is_frequent"
        )
        return labeled.withColumn(
            "structure_size", F.expr(f"map({size_entries})[method]")
        )

    def summary(self) -> DataFrame:
        """Return ``method, structure_size, n_reported, n_false, n_missed``, with one row per method."""

        def build_metric_exprs(method: str) -> dict[str, object]:
            is_reported = f"array_contains(methods, '{method}')"
            return {
                "method": f"'{method}'",
                "structure_size": f"{self._sizes[method]}L",
                "n_reported": f"count_if({is_reported})",
                "n_false": f"count_if({is_reported} AND NOT is_frequent)",
                "n_missed": f"count_if(is_frequent AND NOT {is_reported})",
            }

        return aggregate_rows(
            self._methods_by_item(), map(build_metric_exprs, self._sizes)
        )


def sweep_epsilons(
    items: DataFrame,
    frequency: Frequency,
    eps_permilles: Sequence[int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate sticky sampling at several epsilons, returning ``eps_permille, n_tracked, n_reported, n_false``."""
    n = items.count()
    params_by_permille = {
        permille: replace(frequency, epsilon=permille / 1000)
        for permille in eps_permilles
    }
    rates = [params.admission_rate(n) for params in params_by_permille.values()]
    sticky_counts = count_from_admission(
        items, find_sticky_admissions(items, rates, seed)
    )

    def build_metric_exprs(permille: int) -> dict[str, object]:
        params = params_by_permille[permille]
        is_tracked = f"rate = {params.admission_rate(n)!r}d"
        is_reported = (
            f"{is_tracked} AND est_count >= {params.lowest_reported_share * n!r}d"
        )
        return {
            "eps_permille": permille,
            "n_tracked": f"count_if({is_tracked})",
            "n_reported": f"count_if({is_reported})",
            "n_false": f"count_if({is_reported} AND n_occurrences < {params.phi * n!r}d)",
        }

    return aggregate_rows(sticky_counts, map(build_metric_exprs, params_by_permille))

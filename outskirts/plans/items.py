"""Jobs that count, sample and summarize the stored item log. Items are compared by exact string match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.times import utc_date
from outskirts.operators import estimates, frequent, sampling
from outskirts.operators.summaries import DailySummaries, EndpointReservoirs
from outskirts.params import Frequency
from outskirts.plans.defaults import FREQUENCY, PREFIX_PERCENT, SAMPLE_SIZE
from outskirts.sources.tables import load_items, read_table
from outskirts.workspace import new_scratch_path


def _load_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_items(spark, data_dir).select("seq", "item")


def _load_dated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_items(spark, data_dir).select(
        utc_date("received_at").alias("log_date"), "item"
    )


def first_n_items(
    spark: SparkSession, data_dir: str, n: int | None = None
) -> DataFrame:
    """Return the first ``n`` occurrences (default: 80%) in ``seq`` order, with a zero-based index."""
    return frequent.take_first_items(
        _load_occurrences(spark, data_dir), n, PREFIX_PERCENT
    ).select("seq", "stream_index", "item")


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct item."""
    return frequent.count_items(load_items(spark, data_dir))


def exact_frequent_items(
    spark: SparkSession, data_dir: str, phi: float = FREQUENCY.phi
) -> DataFrame:
    """Return the items whose exact relative frequency is at least ``phi``, ranked in numeric order."""
    return frequent.with_item_rank(
        frequent.frequent_items(load_items(spark, data_dir), phi)
    )


def reservoir_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Draw a reproducible uniform sample of exactly ``size`` occurrences."""
    return sampling.uniform_sample(_load_occurrences(spark, data_dir), size)


def reservoir_frequent_items(
    spark: SparkSession, data_dir: str, frequency: Frequency = FREQUENCY
) -> DataFrame:
    """Estimate the frequent items by reservoir sampling and flag the true positives."""
    return frequent.with_item_rank(
        estimates.estimate_with_reservoir(_load_occurrences(spark, data_dir), frequency)
    )


def sticky_counts(
    spark: SparkSession, data_dir: str, frequency: Frequency = FREQUENCY
) -> DataFrame:
    """Build the sticky-sampling table of tracked items and lower bounds on their counts."""
    items = _load_occurrences(spark, data_dir)
    return sampling.build_sticky_table(
        items, frequency.admission_rate(items.count())
    ).drop("n_occurrences")


def sticky_frequent_items(
    spark: SparkSession, data_dir: str, frequency: Frequency = FREQUENCY
) -> DataFrame:
    """Estimate the frequent items by sticky sampling and flag the true positives."""
    return frequent.with_item_rank(
        estimates.estimate_with_sticky_sampling(
            _load_occurrences(spark, data_dir), frequency
        )
    )


def label_estimates(
    spark: SparkSession, data_dir: str, frequency: Frequency = FREQUENCY
) -> DataFrame:
    """Label each item reported by reservoir or sticky sampling as a true or false positive."""
    labeled = estimates.MethodComparison.of_table(
        _load_occurrences(spark, data_dir), frequency
    ).labeled_items()
    return labeled.filter("method != 'exact'").select("method", "item", "is_frequent")


def frequent_items_report(
    spark: SparkSession, data_dir: str, frequency: Frequency = FREQUENCY
) -> DataFrame:
    """Compare exact counting and both sampling methods by memory usage, false positives and false negatives."""
    return estimates.MethodComparison.of_table(
        _load_occurrences(spark, data_dir), frequency
    ).summary()


def frequent_items_sweep(
    spark: SparkSession,
    data_dir: str,
    prefix_percents: Sequence[int] = (1, 10, 50, 100),
    phi_permilles: Sequence[int] = (1, 5, 15, 50),
) -> DataFrame:
    """Count the frequent items for each combination of log prefix length and frequency threshold."""
    return frequent.sweep_thresholds(
        _load_occurrences(spark, data_dir), prefix_percents, phi_permilles
    )


def sticky_epsilon_sweep(
    spark: SparkSession,
    data_dir: str,
    frequency: Frequency = FREQUENCY,
    eps_permilles: Sequence[int] = (1, 2, 5, 10),
) -> DataFrame:
    """Report the trade-off between sticky-sampling table size and false positives across epsilon values."""
    items = _load_occurrences(spark, data_dir)
    n_frequent = (
        frequent.frequent_items(items, frequency.phi).agg(F.count("*")).scalar()
    )
    return estimates.sweep_epsilons(items, frequency, eps_permilles).withColumn(
        "n_frequent", n_frequent
    )


def frequent_items_per_endpoint(
    spark: SparkSession, data_dir: str, phi: float = FREQUENCY.phi
) -> DataFrame:
    """Find each endpoint's frequent items and flag those that are also frequent overall."""
    frequent_by_endpoint = frequent.find_frequent_items_by(
        load_items(spark, data_dir), phi, ["endpoint"]
    )
    return frequent_by_endpoint.selectExpr(
        "endpoint", "item", "n_occurrences", "n_total AS n_endpoint", "frequent_overall"
    )


def frequent_item_changes(
    spark: SparkSession, data_dir: str, phi: float = FREQUENCY.phi
) -> DataFrame:
    """Report which items enter, remain in or leave the frequent set on each UTC date."""
    return frequent.compute_daily_changes(_load_dated_items(spark, data_dir), phi)


def item_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by endpoint and item format. Non-canonical integer formats split an item's count."""
    return frequent.audit_items(read_table(spark, data_dir, "item_log"), ["endpoint"])


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct item count (the size of an exact count table) per endpoint and overall."""
    return frequent.estimate_distinct(
        load_items(spark, data_dir), "endpoint"
    ).selectExpr(
        "if(is_total, 'all', 'endpoint') AS scope",
        "coalesce(endpoint, '') AS endpoint",
        "n_occurrences",
        "est_distinct",
    )


def merge_reservoirs(
    spark: SparkSession,
    data_dir: str,
    size: int = SAMPLE_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one reservoir per endpoint, then merge them into a uniform sample of the whole log."""
    reservoirs = EndpointReservoirs(
        spark, output_dir or new_scratch_path(spark, "reservoirs"), size
    )
    reservoirs.load(load_items(spark, data_dir))
    return reservoirs.with_merged().drop("n_occurrences")


def merge_item_summaries(
    spark: SparkSession,
    data_dir: str,
    frequency: Frequency = FREQUENCY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write compact daily summaries and estimate the trailing 7-day frequent items using only those summaries."""
    summaries = DailySummaries(
        spark, output_dir or new_scratch_path(spark, "summaries"), frequency.epsilon
    )
    summaries.load(_load_dated_items(spark, data_dir))
    weekly_frequent_items = summaries.trailing_frequent_items(frequency.phi, n_days=7)
    return weekly_frequent_items.selectExpr(
        "log_date", "item", "est_count", "n_period AS n_week"
    )

"""Compact persisted summaries of an item log that can be queried without rescanning the log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outskirts.operators.frequent import count_candidates
from outskirts.operators.sampling import merge_samples, sample_per_group
from outskirts.params import DEFAULT_SEED, parse_positive_int, validate_fraction
from outskirts.sources.stored_table import StoredTable


class DailySummaries:
    """One row per date, holding its total occurrence count and the exact counts of its frequent items.

    A summary retains items with a daily relative frequency of at least ``epsilon / 2``, so it holds at most
    ``2 / epsilon`` items. Over any period, an item is undercounted by less than ``epsilon / 2`` of the total.
    """

    _SCHEMA = "log_date date, n_total bigint, counts array<struct<item: string, n_occurrences: bigint>>"

    def __init__(self, spark: SparkSession, path: str, epsilon: float):
        self.table = StoredTable(spark, path, self._SCHEMA, key=["log_date"])
        self._kept_share = validate_fraction("epsilon", epsilon) / 2

    def load(self, items: DataFrame) -> None:
        """Summarize complete days of ``log_date, item`` rows and upsert the summaries by date."""
        counts, daily_totals = count_candidates(items, self._kept_share, ["log_date"])
        entries = F.collect_list(F.struct("item", "n_occurrences")).alias("counts")
        frequent = counts.filter("is_frequent").groupBy("log_date").agg(entries)
        self.table.upsert(
            daily_totals.join(frequent, "log_date", "left").withColumn(
                "counts", F.coalesce("counts", F.array())
            )
        )

    def trailing_frequent_items(self, phi: float, n_days: int) -> DataFrame:
        """Return ``log_date, item, est_count, n_period`` for the ``n_days`` window ending on each stored date.

        Every item with a relative frequency of at least ``phi`` is reported, and none below ``phi - epsilon``.
        """
        window_end_dates = F.expr(
            f"explode(sequence(log_date, log_date + {parse_positive_int('n_days', n_days) - 1}))"
        )
        period_window = Window.partitionBy("last_date")
        return (
            self.table.read()
            .withColumn("last_date", window_end_dates)
            .withColumn("n_period", F.sum("n_total").over(period_window))
            .withColumn("latest_stored", F.max("log_date").over(period_window))
            .filter("latest_stored = last_date")
            .select(
                F.col("last_date").alias("log_date"), "n_period", F.inline("counts")
            )
            .groupBy("log_date", "item", "n_period")
            .agg(F.sum("n_occurrences").alias("est_count"))
            .filter(
                F.col("est_count")
                >= F.col("n_period")
                * (validate_fraction("phi", phi) - self._kept_share)
            )
        )


class EndpointReservoirs:
    """One persisted uniform sample per endpoint, with the number of occurrences it represents."""

    _SCHEMA = "seq bigint, endpoint string, item string, n_occurrences bigint"

    def __init__(
        self, spark: SparkSession, path: str, size: int, seed: int = DEFAULT_SEED
    ):
        self.table = StoredTable(spark, path, self._SCHEMA)
        self._size = size
        self._seed = seed

    def load(self, items: DataFrame) -> None:
        """Sample ``seq, endpoint, item`` rows per endpoint and overwrite the stored samples."""
        occurrences = items.select("seq", "endpoint", "item")
        self.table.replace(
            sample_per_group(occurrences, self._size, ["endpoint"], seed=self._seed)
        )

    def with_merged(self) -> DataFrame:
        """Return the stored rows with an ``in_merged`` flag marking a uniform sample across all endpoints.

        The lowest random keys overall are also among the lowest for their own endpoints, so merging the
        stored samples gives exactly the same result as sampling the full log.
        """
        samples = self.table.read()
        merged = merge_samples(samples, self._size, seed=self._seed).selectExpr(
            "seq", "true AS in_merged"
        )
        return samples.join(merged, "seq", "left").fillna({"in_merged": False})

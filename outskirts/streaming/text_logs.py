"""Cumulative frequent items after each file in a folder of plain text logs with one item per line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outskirts.operators.frequent import count_items
from outskirts.operators.skew import LookupTable, lookup_join
from outskirts.params import validate_fraction
from outskirts.sources.text_lines import number_lines
from outskirts.streaming.job import OutOfOrderError, StreamJob
from outskirts.workspace import materialize, materialize_with_metrics


class TextLogsJob(StreamJob):
    """Appends every line from ``read_text_stream`` to ``lines`` and a report for each file to ``frequent``.

    A report lists the items that make up at least the fraction ``phi`` of all lines up to the end of that file.
    Files are processed in name order and must arrive in that order; batch boundaries do not affect the results.
    """

    def __init__(self, spark: SparkSession, folder: str, phi: float):
        super().__init__(spark, folder, phi=phi)
        self._phi = validate_fraction("phi", phi)
        self.lines = self._table(
            "lines", "file_name string, line_no bigint, item string"
        )
        self.counts = self._table(
            "counts", "item string, n_occurrences bigint", key=["item"]
        )
        self.totals = self._table(
            "totals", "file_name string, n_total bigint, n_distinct bigint"
        )
        self.frequent = self._table(
            "frequent",
            "file_name string, item string, n_occurrences bigint, n_total bigint, n_distinct bigint",
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        lines = number_lines(batch).withColumnRenamed("line", "item")
        batch_counts, metrics = materialize_with_metrics(
            count_items(lines, ["file_name"]), first_file=F.min("file_name")
        )
        if (first_file := metrics["first_file"]) is None:
            return
        last_file, n_total, n_distinct = self.totals.read(version - 1).first() or (
            "",
            0,
            0,
        )
        if first_file <= last_file:
            raise OutOfOrderError(f"the file {first_file} arrived after {last_file}")

        running_counts = materialize(
            self._running_counts(batch_counts, first_file, n_total, version)
        )
        file_totals = self._running_totals(running_counts, n_total, n_distinct)
        self.lines.append(lines, version)
        self.frequent.append(self._reports(running_counts, file_totals), version)
        self.counts.upsert(
            running_counts.filter("next_file IS NULL AND n_added > 0"), version
        )
        self.totals.replace(
            file_totals.rows.orderBy(F.desc("file_no")).limit(1), version
        )

    def _running_counts(
        self, batch_counts: DataFrame, first_file: str, n_total: int, version: int
    ) -> DataFrame:
        """Return cumulative ``n_occurrences`` per item and file, valid until the ``next_file`` containing the item."""
        prev_counts = self.counts.read(version - 1).toDF("item", "n_known")
        # Carry forward frequent items: they can stay above the threshold even if no new file contains them.
        prev_frequent = prev_counts.filter(
            F.col("n_known") >= self._phi * n_total
        ).select(F.lit(first_file), "item", F.lit(0))
        increments = (
            batch_counts.union(prev_frequent)
            .repartition("item")
            .groupBy("item", "file_name")
        )
        increments = increments.agg(F.sum("n_occurrences").alias("n_added"))
        item_window = Window.partitionBy("item").orderBy("file_name")
        running_columns = {
            "n_occurrences": F.coalesce("n_known", F.lit(0))
            + F.sum("n_added").over(item_window),
            "next_file": F.lead("file_name").over(item_window),
        }
        # Semi-join first so that only the stored counts of these items are shuffled.
        matched_counts = lookup_join(
            prev_counts, increments.select("item").distinct(), ["item"], "left_semi"
        )
        return increments.join(matched_counts, "item", "left").withColumns(
            running_columns
        )

    @staticmethod
    def _running_totals(
        running_counts: DataFrame, n_total: int, n_distinct: int
    ) -> LookupTable:
        """Return ``file_name, file_no, n_total, n_distinct`` as of the end of each new file."""
        file_counts = running_counts.groupBy("file_name").agg(
            F.sum("n_added").alias("n_lines"),
            F.expr("count_if(n_occurrences = n_added) AS n_new"),
        )
        # An unpartitioned window is safe: there is one row per file, and the driver already holds the batch's file list.
        file_window = Window.orderBy("file_name")
        return LookupTable(
            file_counts.select(
                "file_name",
                F.row_number().over(file_window).alias("file_no"),
                (F.sum("n_lines").over(file_window) + n_total).alias("n_total"),
                (F.sum("n_new").over(file_window) + n_distinct).alias("n_distinct"),
            )
        )

    def _reports(
        self, running_counts: DataFrame, file_totals: LookupTable
    ) -> DataFrame:
        is_frequent = F.col("n_occurrences") >= F.col("n_total") * self._phi
        range_ends = file_totals.rows.selectExpr(
            "file_name AS next_file", "file_no - 1 AS last_no"
        )
        file_ranges = (
            file_totals.join(running_counts, ["file_name"])
            .filter(is_frequent)
            .join(range_ends, "next_file", "left")
        )
        file_no = F.explode(
            F.sequence(
                "file_no",
                F.coalesce("last_no", F.lit(file_totals.rows.count()).cast("int")),
            )
        )
        forward_filled = file_ranges.select(
            "item", "n_occurrences", file_no.alias("file_no")
        )
        return file_totals.join(forward_filled, ["file_no"]).filter(is_frequent)

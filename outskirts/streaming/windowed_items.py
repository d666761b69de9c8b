"""Frequent items over sliding event-time windows on ``sent_at``.

Time is split into *panes* of ``gcd(window, slide)`` hours, so no window boundary falls inside one. Each row is
counted once, in its pane, however many windows overlap it. Counts are kept in a table that is read and written
in bulk: most items are rare, and a state store would look up, write and evict each one individually.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.times import HOUR_MICROS, classify_timing_error
from outskirts.operators.skew import LookupTable, lookup_join
from outskirts.params import parse_positive_int, validate_fraction
from outskirts.sources.tables import SCHEMAS
from outskirts.streaming.job import StreamJob
from outskirts.workspace import materialize, scratch_scope

_REPORT_SCHEMA = (
    "window_start timestamp, item string, n_occurrences bigint, n_window bigint"
)
_COUNTS_SCHEMA = "pane timestamp, item string, n_occurrences bigint"

_SECOND_MICROS = 1_000_000
_MIN_TIMESTAMP = -(2**63)


class WindowFrequentItemsJob(StreamJob):
    """Counts items per window in an ``item_log`` stream that arrives in ``received_at`` order.

    A row is accepted if it was received at most ``max_delay_hours`` after it was sent, so a watermark just
    beyond that delay closes a window only when it is complete. Its frequent items are then appended to
    ``closed`` exactly once. The same query quarantines late, early and null-timestamp rows in ``set_aside``.

    ``pending`` holds the exact counts that open windows still need. Its mark is the start of the first open window.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        phi: float,
        window_hours: int = 24,
        slide_hours: int = 6,
        max_delay_hours: int = 1,
    ):
        self._phi = validate_fraction("phi", phi)
        self._window_hours = parse_positive_int("window_hours", window_hours)
        self._slide_hours = parse_positive_int("slide_hours", slide_hours)
        self._max_delay_hours = parse_positive_int("max_delay_hours", max_delay_hours)
        if slide_hours > window_hours:
            raise ValueError(
                f"slide_hours must be at most window_hours, got {slide_hours} and {window_hours}"
            )
        self._pane_hours = math.gcd(window_hours, slide_hours)
        super().__init__(
            spark,
            folder,
            phi=phi,
            window=window_hours,
            slide=slide_hours,
            delay=max_delay_hours,
            pane=self._pane_hours,
        )
        self.pending = self._table("pending", _COUNTS_SCHEMA)
        self.closed = self._table("closed", _REPORT_SCHEMA)
        self.still_open = self._table("still_open", _REPORT_SCHEMA)
        self.set_aside = self._table(
            "set_aside", f"{SCHEMAS['item_log']}, reason string"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn(
            "reason",
            classify_timing_error(
                "sent_at", "received_at", self._max_delay_hours * HOUR_MICROS
            ),
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        is_valid = F.expr("reason IS NULL AND item IS NOT NULL")
        n_rejected, max_event_time = batch.agg(
            F.count("reason"), F.max(F.when(is_valid, F.unix_micros("sent_at")))
        ).first()
        if n_rejected:
            self.set_aside.append(batch.filter("reason IS NOT NULL"), version)
        if max_event_time is None:
            return

        prev_open_start = self.pending.mark(version - 1, _MIN_TIMESTAMP)
        open_start = self._first_open(max_event_time)
        pane = F.window("sent_at", f"{self._pane_hours} hours").start
        new_rows = batch.filter(is_valid).select(
            pane.alias("pane"), "item", F.expr("1L AS n_occurrences")
        )
        if open_start <= prev_open_start:
            self.pending.append(
                _sum_counts(new_rows, "pane", "item"), version, mark=prev_open_start
            )
            return
        counts = materialize(
            _sum_counts(new_rows.union(self.pending.read(version - 1)), "pane", "item"),
            session=self.spark,
        )
        is_newly_closed = F.unix_micros("window_start").between(
            prev_open_start, open_start - 1
        )
        self.closed.append(self._frequent(counts, is_newly_closed), version)
        self.pending.replace(
            counts.filter(F.unix_micros("pane") >= open_start), version, mark=open_start
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then publish provisional results for the open windows."""
        super().catch_up(stream)
        self.publish_open_windows()

    def publish_open_windows(self) -> None:
        """Overwrite ``still_open`` with provisional results for the open windows."""
        if (version := self.pending.version) < 0:
            return
        is_open = F.unix_micros("window_start") >= self.pending.mark(version)
        with scratch_scope(self.spark):
            counts = materialize(
                _sum_counts(self.pending.read(version), "pane", "item")
            )
            self.still_open.replace(self._frequent(counts, is_open))

    def result(self) -> DataFrame:
        """Return ``window_start, item, n_occurrences, n_window`` for closed windows and published open windows."""
        closed = self.closed.read()
        return closed.unionByName(
            self.still_open.read().join(closed, "window_start", "left_anti")
        )

    def _first_open(self, max_event_time: int) -> int:
        """Return the start of the earliest window still open at ``max_event_time``, in epoch microseconds."""
        watermark = (
            max_event_time - self._max_delay_hours * HOUR_MICROS - _SECOND_MICROS
        )
        slide_micros = self._slide_hours * HOUR_MICROS
        return (
            (watermark - self._window_hours * HOUR_MICROS) // slide_micros + 1
        ) * slide_micros

    def _frequent(self, counts: DataFrame, window_filter: Column) -> DataFrame:
        """Return the frequent items of the windows matching ``window_filter``, given one count per pane and item."""
        window = F.window(
            "pane", f"{self._window_hours} hours", f"{self._slide_hours} hours"
        )

        def sum_by_window(df: DataFrame, *keys: str) -> DataFrame:
            return _sum_counts(
                df.withColumn("window_start", window.start).filter(window_filter),
                "window_start",
                *keys,
            )

        # An item frequent in a window must be frequent in one of its panes. The threshold allows for rounding error.
        pane_totals = LookupTable(
            counts.groupBy("pane").agg(F.sum("n_occurrences").alias("n_pane"))
        )
        frequent_in_pane = pane_totals.join(counts, ["pane"]).filter(
            F.col("n_occurrences") >= F.col("n_pane") * self._phi * (1 - 1e-9)
        )
        candidates = lookup_join(
            counts, frequent_in_pane.select("item").distinct(), ["item"]
        )
        window_totals = sum_by_window(
            pane_totals.rows.toDF("pane", "n_occurrences")
        ).toDF("window_start", "n_window")
        return lookup_join(
            sum_by_window(candidates, "item"), window_totals, ["window_start"]
        ).filter(F.col("n_occurrences") >= F.col("n_window") * self._phi)


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("n_occurrences").alias("n_occurrences"))

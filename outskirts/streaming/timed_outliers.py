"""Exact outlier detection over event-time windows of a ``point_feed`` stream.

Rows arrive in ``received_at`` order and are accepted only if received at most an hour after ``observed_at``.
The watermark therefore trails the latest arrival by an hour, and results before it are final. State holds
only the rows that may still be needed. Each ``feed_id`` is accepted or quarantined once.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.geometry import XY_AXES, has_valid_coordinates
from outskirts.functions.times import (
    DAY_MICROS,
    HOUR_MICROS,
    classify_timing_error,
    utc_date,
)
from outskirts.operators.outliers import exact_outliers, find_recent_outliers
from outskirts.params import parse_positive_decimal, parse_positive_int
from outskirts.sources.tables import SCHEMAS
from outskirts.streaming.job import StreamJob, deduplicate_by_id
from outskirts.workspace import scratch_scope

MAX_LATENESS_MICROS = HOUR_MICROS

_INITIAL_WATERMARK = -(2**62)


class _EventTimeJob(StreamJob):
    """Appends final results to ``closed`` exactly once and quarantines rejected rows in ``set_aside``.

    ``pending`` buffers the rows still needed; its mark is the watermark before which all results are final.
    """

    # The result schema, and the time granularity at which results are finalized.
    RESULT: str
    STEP_MICROS: int

    stateful = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        radius: float,
        max_neighbors: int,
        lookback_micros: int = 0,
    ):
        self._radius = parse_positive_decimal("radius", radius)
        self._max_neighbors = parse_positive_int("max_neighbors", max_neighbors)
        self._lookback = lookback_micros
        super().__init__(
            spark,
            folder,
            radius=self._radius,
            max_neighbors=max_neighbors,
            lookback=lookback_micros,
        )
        self.closed = self._table("closed", self.RESULT)
        self.still_open = self._table("still_open", self.RESULT)
        self.pending = self._table(
            "pending", "feed_id bigint, x double, y double, observed_at timestamp"
        )
        self.set_aside = self._table(
            "set_aside", f"{SCHEMAS['point_feed']}, reason string"
        )

    @abstractmethod
    def _evaluate(self, df: DataFrame, output_filter: Column) -> DataFrame:
        """Return the results for the rows of ``df`` that satisfy ``output_filter``."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_by_id(stream, "feed_id", "received_at")

    def absorb(self, batch: DataFrame, version: int) -> None:
        event_time = F.unix_micros("observed_at")
        prev_watermark = self.pending.mark(
            as_of=version - 1, default=_INITIAL_WATERMARK
        )
        reject_reason = F.coalesce(
            F.when(~has_valid_coordinates(), "bad_position"),
            classify_timing_error("observed_at", "received_at", MAX_LATENESS_MICROS),
            F.when(event_time < prev_watermark, "already_closed"),
        )
        if (
            max_received_at := batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
        ) is None:
            return
        batch = batch.withColumn("reason", reject_reason)
        self.set_aside.append(batch.filter("reason IS NOT NULL"), version)

        buffered_rows = self.pending.read(version - 1)
        valid_rows = batch.filter("reason IS NULL").select(*buffered_rows.columns)
        watermark = (
            (max_received_at - MAX_LATENESS_MICROS)
            // self.STEP_MICROS
            * self.STEP_MICROS
        )
        if watermark <= prev_watermark:
            self.pending.append(valid_rows, version, mark=prev_watermark)
            return
        rows = buffered_rows.union(valid_rows)
        self.closed.append(
            self._evaluate(
                rows, (event_time >= prev_watermark) & (event_time < watermark)
            ),
            version,
        )
        self.pending.replace(
            rows.filter(event_time >= watermark - self._lookback),
            version,
            mark=watermark,
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then publish the provisional results."""
        super().catch_up(stream)
        self.publish_open()

    def publish_open(self) -> None:
        """Overwrite ``still_open`` with provisional results based on the rows received so far."""
        if (version := self.pending.version) >= 0:
            is_open = F.unix_micros("observed_at") >= self.pending.mark(version)
            with scratch_scope(self.spark):
                self.still_open.replace(
                    self._evaluate(self.pending.read(version), is_open), version
                )

    def result(self) -> DataFrame:
        """Return the final results, plus the provisional ones if they were published after the latest batch."""
        if self.still_open.version < max(self.pending.version, self.closed.version):
            return self.closed.read()
        return self.closed.read().union(self.still_open.read())


class DailyOutliersJob(_EventTimeJob):
    """Finds the exact outliers within each UTC date of ``observed_at``."""

    RESULT = "feed_id bigint, observed_date date, n_neighbors bigint"
    STEP_MICROS = DAY_MICROS

    def _evaluate(self, df: DataFrame, output_filter: Column) -> DataFrame:
        points = df.filter(output_filter).select(
            "feed_id", *XY_AXES, utc_date("observed_at").alias("observed_date")
        )
        return exact_outliers(
            points, self._radius, self._max_neighbors, by=["observed_date"]
        )


class RecentOutliersJob(_EventTimeJob):
    """Flags points with few neighbors in a lookback window of ``hours`` ending at their event time."""

    RESULT = "feed_id bigint, observed_at timestamp, n_recent bigint"
    STEP_MICROS = 1

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        radius: float,
        max_neighbors: int,
        hours: int = 6,
    ):
        super().__init__(
            spark,
            folder,
            radius,
            max_neighbors,
            parse_positive_int("hours", hours) * HOUR_MICROS,
        )

    def _evaluate(self, df: DataFrame, output_filter: Column) -> DataFrame:
        points = df.select("feed_id", *XY_AXES, "observed_at")
        return find_recent_outliers(
            points, self._radius, self._max_neighbors, "observed_at", self._lookback
        ).filter(output_filter)

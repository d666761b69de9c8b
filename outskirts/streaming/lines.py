"""Streaming jobs that consume item lines from a ``LineSource``.

A Parquet source provides ``batch_id, batch_time, payload`` rows, where each non-null payload entry is a line.
Socket and text sources provide raw lines, which are packed into the same schema. Each ``batch_id`` is processed once.
"""

import time
from dataclasses import astuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.operators.estimates import MethodComparison
from outskirts.operators.frequent import count_items
from outskirts.operators.ordering import with_row_index
from outskirts.operators.skew import LookupTable, lookup_join
from outskirts.params import DEFAULT_SEED, Frequency, parse_positive_int
from outskirts.sources import filesystem
from outskirts.sources.streams import pack_lines
from outskirts.sources.tables import SCHEMAS
from outskirts.streaming.job import OutOfOrderError, StreamJob, deduplicate_by_id
from outskirts.streaming.samples import ReservoirJob, StickyJob


class StreamEndedError(RuntimeError):
    """Raised when the stream ends or times out before the requested number of lines is read."""


def _is_unbatched(df: DataFrame) -> bool:
    return "batch_id" not in df.columns


def _sizes(batches: DataFrame) -> DataFrame:
    return batches.selectExpr(
        "batch_id", "nvl(array_size(array_compact(payload)), 0) AS n_lines"
    ).distinct()


class IngestLinesJob(StreamJob):
    """Appends each line exactly once to the ``lines`` table, with its batch id and 1-based position in the batch."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lines = self._table(
            "lines", "batch_id bigint, line_no int, batch_time timestamp, item string"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        self.stateful = not _is_unbatched(stream)
        return (
            stream if _is_unbatched(stream) else deduplicate_by_id(stream, "batch_id")
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        batches = pack_lines(batch, version) if _is_unbatched(batch) else batch
        lines = batches.selectExpr(
            "batch_id",
            "batch_time",
            "posexplode(array_compact(payload)) AS (offset, item)",
        )
        self.lines.append(lines.withColumn("line_no", F.col("offset") + 1), version)


class FirstLinesJob(StreamJob):
    """Ingests exactly the first ``n`` lines into the ``lines`` table, indexed from 0 in ``batch_id`` order.

    For Parquet sources, only batch ids are streamed. Payloads are then read from just enough files to cover
    ``n`` lines, so a large backlog is cheap. The ``taken`` table records the processed batches; an unseen
    batch with an id below the highest processed id raises ``OutOfOrderError``.
    """

    POLL_SECONDS = 0.2

    def __init__(self, spark: SparkSession, folder: str, n: int, **settings: object):
        super().__init__(spark, folder, n=n, **settings)
        if n < 0:
            raise ValueError(f"n must not be negative, got {n}")
        self.n = n
        self.lines = self._table("lines", "stream_index bigint, item string")
        self.taken = self._table("taken", "batch_id bigint")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select only batch ids and file paths if the stream reads ``item_batches`` files."""
        try:
            return (
                stream
                if _is_unbatched(stream)
                else stream.select("batch_id", "_metadata.file_path")
            )
        except AnalysisException:
            return stream

    def absorb(self, batch: DataFrame, version: int) -> None:
        n_ingested = self.taken.mark(as_of=version - 1)
        if (n_needed := self.n - n_ingested) <= 0:
            return
        batches = (
            pack_lines(batch, version)
            if _is_unbatched(batch)
            else self._next_batches(batch, n_needed, version)
        )
        # Sort only the batch sizes; each line's index is derived from its batch's start offset.
        batch_offsets, n_new = with_row_index(
            _sizes(batches), ["batch_id"], "start", weight="n_lines"
        )
        selected_batches = batch_offsets.filter(f"start < {n_needed}")
        lines = (
            lookup_join(batches, selected_batches, ["batch_id"])
            .dropDuplicates(["batch_id"])
            .selectExpr("start", "posexplode(array_compact(payload)) AS (offset, item)")
            .selectExpr(f"{n_ingested} + start + offset AS stream_index", "item")
        )
        self.lines.append(lines.filter(f"stream_index < {self.n}"), version)
        self._absorb_lines(
            self.lines.read(version).filter(f"stream_index >= {n_ingested}"), version
        )
        self.taken.append(
            selected_batches, version, mark=min(self.n, n_ingested + n_new)
        )

    def _absorb_lines(self, lines: DataFrame, version: int) -> None:
        """Hook for subclasses to process newly ingested lines."""

    def _is_new(self, batch_ids: DataFrame, version: int) -> Column:
        """Return a filter for batches after the last processed one, verifying that all others are duplicates."""
        processed = self.taken.read(version - 1)
        if (
            version == 0
            or (max_batch_id := processed.agg(F.max("batch_id")).first()[0]) is None
        ):
            return F.lit(True)
        late_ids = LookupTable(
            batch_ids.filter(F.col("batch_id") <= max_batch_id)
            .select("batch_id")
            .distinct()
        )
        if out_of_order := late_ids.rows.join(
            late_ids.join(processed, ["batch_id"]), "batch_id", "left_anti"
        ).first():
            raise OutOfOrderError(
                f"batch {out_of_order.batch_id} arrived after batch {max_batch_id}"
            )
        return F.col("batch_id") > max_batch_id

    def _next_batches(
        self, batch_ids: DataFrame, n_needed: int, version: int
    ) -> DataFrame:
        """Return all new batches up to an id that covers ``n_needed`` lines, reading progressively more files."""
        is_new = self._is_new(batch_ids, version)
        if "payload" in batch_ids.columns:
            return batch_ids.filter(is_new)
        # Safe to collect: Spark has already listed this micro-batch's files on the driver.
        min_ids = (
            batch_ids.filter(is_new)
            .groupBy("file_path")
            .agg(F.min("batch_id"))
            .collect()
        )
        files = sorted(
            (min_id, filesystem.escape_glob(unquote(path))) for path, min_id in min_ids
        )
        reader, n_files = self.spark.read.schema(SCHEMAS["item_batches"]), 1
        while n_files < len(files):
            is_complete = F.col("batch_id") < files[n_files][0]
            batches = reader.parquet(*(path for _, path in files[:n_files])).filter(
                is_new & is_complete
            )
            if (_sizes(batches).agg(F.sum("n_lines")).first()[0] or 0) >= n_needed:
                return batches
            n_files *= 4
        return reader.parquet(*(path for _, path in files)).filter(is_new)

    def _n_done(self) -> int:
        return self.taken.mark()

    def run(self, stream: DataFrame, idle_seconds: float | None = None) -> None:
        """Run until ``n`` lines are ingested and stop the query, or raise ``StreamEndedError``.

        Without ``idle_seconds``, only the files already available are processed. With it, the job waits
        for more data (required for sockets) until the stream has been idle for that long.
        """
        self._claim_folder()
        if self._n_done() >= self.n:
            return
        query = (
            self.start(stream)
            if idle_seconds
            else self.start(stream, availableNow=True)
        )
        try:
            last_active = time.monotonic()
            while (
                not query.awaitTermination(self.POLL_SECONDS)
                and self._n_done() < self.n
            ):
                if query.status["isDataAvailable"]:
                    last_active = time.monotonic()
                elif idle_seconds and time.monotonic() - last_active > idle_seconds:
                    break
        finally:
            query.stop()
        if (n_ingested := self._n_done()) < self.n:
            raise StreamEndedError(
                f"the stream ended after {n_ingested} of {self.n} lines"
            )


class FrequentLinesJob(FirstLinesJob):
    """Runs exact counting, plus reservoir and sticky sampling per frequency, on the same first ``n`` lines."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: int,
        *frequencies: Frequency,
        seed: int = DEFAULT_SEED,
    ):
        super().__init__(
            spark,
            folder,
            parse_positive_int("n", n),
            seed=seed,
            shares=tuple(map(astuple, frequencies)),
        )
        self._samplers = {
            frequency: (
                ReservoirJob(
                    spark, f"{folder}/samples_{index}", frequency.reservoir_size, seed
                ),
                StickyJob(
                    spark,
                    f"{folder}/samples_{index}",
                    frequency.admission_rate(self.n),
                    seed,
                ),
            )
            for index, frequency in enumerate(frequencies)
        }

    def _absorb_lines(self, lines: DataFrame, version: int) -> None:
        for samplers in self._samplers.values():
            for sampler in samplers:
                sampler.absorb(lines.withColumnRenamed("stream_index", "seq"), version)

    def comparison(self, frequency: Frequency | None = None) -> MethodComparison:
        """Compare the three methods at ``frequency`` (by default the first one). Call after ``run`` has returned."""
        frequency = frequency or next(iter(self._samplers))
        reservoir, sticky = self._samplers[frequency]
        return MethodComparison(
            self.lines.read(),
            reservoir.sample.read(),
            sticky.tracked.read(),
            self.n,
            frequency,
        )


class ItemCountsJob(StreamJob):
    """Maintains exact item counts in Spark's state store and upserts changed counts into ``counts``."""

    output_mode = "update"
    stateful = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = self._table(
            "counts", "item string, n_occurrences bigint", key=["item"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        if _is_unbatched(stream):
            return count_items(stream.withColumnRenamed(stream.columns[-1], "item"))
        batches = deduplicate_by_id(stream.select("batch_id", "payload"), "batch_id")
        return count_items(
            batches.select(F.explode("payload").alias("item")).filter(
                "item IS NOT NULL"
            )
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        self.counts.upsert(batch, version)

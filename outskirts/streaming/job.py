"""Shared streaming job infrastructure: state directory, checkpointing and exactly-once writes.

A job writes micro-batch ``n`` as version ``n`` of its tables and reads its previous state as of
version ``n - 1``. When Spark replays a batch after a restart, committed writes are skipped
and the remaining writes see the same input as before.
"""

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from outskirts.session import STATE_STORE_CONF, set_defaults
from outskirts.sources import filesystem
from outskirts.sources.stored_table import StoredTable
from outskirts.workspace import materialize, scratch_scope


class OutOfOrderError(RuntimeError):
    """Raised when an order-dependent job receives new rows that precede rows it has already processed."""


def deduplicate_by_id(
    stream: DataFrame, id_col: str, *extra_key_cols: str
) -> DataFrame:
    """Drop redelivered rows, however late they arrive. Seen ids are kept in Spark's state store.

    Rows are first deduplicated within each task, so a hot key does not skew one partition. ``extra_key_cols``
    must be identical across duplicates. If one of them has a watermark, ids older than it are evicted.
    """

    @F.pandas_udf("boolean")
    def is_first_occurrence(ids: pd.Series) -> pd.Series:
        return ~ids.duplicated()

    return stream.where(
        is_first_occurrence.asNondeterministic()(id_col)
    ).dropDuplicates([id_col, *extra_key_cols])


class StreamJob(ABC):
    """A streaming query and the tables it maintains in ``folder``.

    To resume, create the same job with the same directory and start it again. ``settings`` are the
    parameters that the stored state depends on; resuming with different values raises an error.
    """

    output_mode = "append"

    # Whether ``prepare`` uses Spark's state store. If so, each micro-batch must be computed exactly once.
    stateful = False

    def __init__(self, spark: SparkSession, folder: str, **settings: object):
        self.spark = spark
        self.folder = folder
        self._signature = ",".join(
            [
                type(self).__name__,
                *(f"{name}={value}" for name, value in settings.items()),
            ]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``absorb``."""
        return stream

    @abstractmethod
    def absorb(self, batch: DataFrame, version: int) -> None:
        """Process one prepared micro-batch and commit it to the job's tables as ``version``."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query; ``trigger`` is forwarded to ``DataStreamWriter.trigger``."""
        self._claim_folder()
        set_defaults(stream.sparkSession, STATE_STORE_CONF)
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._on_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for the query's offsets and state."""
        return f"{self.folder}/checkpoint"

    def _claim_folder(self) -> None:
        markers = filesystem.glob(
            self.spark, f"{filesystem.escape_glob(self.folder)}/settings/*"
        )
        if not markers:
            filesystem.touch(self.spark, f"{self.folder}/settings/{self._signature}")
        elif (stored := posixpath.basename(markers[0])) != self._signature:
            raise ValueError(
                f"{self.folder} holds the state of {stored}; {self._signature} needs a folder of its own"
            )

    def _table(
        self, name: str, schema: str, **table_options: Sequence[str]
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, **table_options)

    def _on_batch(self, batch: DataFrame, version: int) -> None:
        with scratch_scope(self.spark):
            self.absorb(
                materialize(batch, session=self.spark) if self.stateful else batch,
                version,
            )

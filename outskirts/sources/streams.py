"""Streaming sources: Parquet directories with a declared schema, text directories, and TCP sockets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.operators.ordering import with_row_index
from outskirts.sources import filesystem
from outskirts.sources.tables import SCHEMAS
from outskirts.sources.text_lines import (
    relative_file_name,
    number_lines,
    add_source_metadata,
)

# Batch size used when packing the raw lines of a micro-batch.
LINES_PER_BATCH = 4_096
_BATCH_BITS = 36


def read_folder_stream(
    spark: SparkSession, path: str, table_name: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path``, oldest first, using the schema of ``table_name``.

    ``max_files`` limits the number of files per micro-batch; by default all available files are read.
    """
    if not filesystem.glob(spark, path):
        raise FileNotFoundError(f"no folder to stream from at {path}")
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def read_text_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream ``file_name, split, line`` from UTF-8 text files placed atomically under ``path``, oldest first."""
    file_name = relative_file_name(spark, path, "folder to stream from")
    reader = (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )
    return add_source_metadata(reader.text(path, recursiveFileLookup=True), file_name)


def table_glob(data_dir: str, table_name: str) -> str:
    """Return an input table's path as a glob pattern, which a stream reader accepts even for a single file."""
    return f"{filesystem.escape_glob(data_dir)}/{{{table_name}.parquet}}"


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream an input table: its existing files first, then any files added later.

    The existing files are unordered, so they are read as a single micro-batch, within which
    jobs rely on the ordering columns.
    """
    return read_folder_stream(spark, table_glob(data_dir, table_name), table_name)


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket as ``value``, in order. A socket cannot replay lines after a restart."""
    return (
        spark.readStream.format("socket")
        .options(host=host, port=port, numPartitions=1)
        .load()
    )


@dataclass(frozen=True)
class LineSource:
    """A source of item lines: either a ``folder``, or a socket's ``host`` and ``port``.

    The directory contains ``item_batches`` files or, if ``text`` is set, text files with one item per line.
    """

    folder: str | None = None
    host: str | None = None
    port: int | None = None
    max_files: int | None = None
    text: bool = False

    def __post_init__(self) -> None:
        if (self.host is not None, self.port is not None) != (
            self.is_socket,
            self.is_socket,
        ):
            raise ValueError("give either a folder, or a host and a port")

    @property
    def is_socket(self) -> bool:
        """Whether the source is a socket, which does not signal end of stream."""
        return self.folder is None

    def open(self, spark: SparkSession) -> DataFrame:
        """Return the source as a streaming DataFrame."""
        if self.is_socket:
            return read_socket_stream(spark, self.host, self.port)
        if self.text:
            return read_text_stream(spark, self.folder, self.max_files)
        return read_folder_stream(spark, self.folder, "item_batches", self.max_files)


def pack_lines(lines: DataFrame, epoch_id: int) -> DataFrame:
    """Convert a socket or ``read_text_stream`` micro-batch to the ``item_batches`` schema, with increasing batch ids.

    Files in the same micro-batch are ordered by name.
    """
    if "file_name" in lines.columns:
        numbered = number_lines(lines)
    else:
        # The socket source has a single partition, so these ids are consecutive.
        numbered = lines.selectExpr(
            "'' AS file_name",
            "monotonically_increasing_id() AS line_no",
            "value AS line",
        )
    batches = numbered.groupBy(
        "file_name", F.expr(f"line_no DIV {LINES_PER_BATCH} AS part")
    ).agg(F.expr("sort_array(collect_list(struct(line_no, line))).line AS payload"))
    indexed, _ = with_row_index(batches, ["file_name", "part"], "place")
    return indexed.selectExpr(
        f"{epoch_id << _BATCH_BITS}L + place AS batch_id",
        "now() AS batch_time",
        "payload",
    )

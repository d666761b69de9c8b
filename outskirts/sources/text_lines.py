"""Source metadata for text lines: file name and line number, regardless of how the file is split across tasks."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outskirts.operators.skew import lookup_join
from outskirts.sources import filesystem
from outskirts.workspace import materialize


def relative_file_name(spark: SparkSession, path: str, description: str) -> Column:
    """Return each row's file path relative to ``path``, or its base name if ``path`` is a file. The path must exist."""
    if not (matches := filesystem.glob(spark, path)):
        raise FileNotFoundError(f"no {description} at {path}")
    # The path is a URI, where '+' is literal. Escape it so url_decode does not turn it into a space.
    parts = F.split(
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))), "/+"
    )
    start = F.least(
        F.lit(len(posixpath.commonpath(matches).split("/")) + 1), F.size(parts)
    )
    return F.array_join(F.slice(parts, start, F.size(parts)), "/").alias("file_name")


def add_source_metadata(text_df: DataFrame, file_name: Column) -> DataFrame:
    """Return ``file_name, split, line`` for batch or streaming text; ``split`` is the input split's byte offset."""
    return text_df.select(
        file_name,
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Return ``file_name, line_no, line`` for the output of ``add_source_metadata``, numbered from 1 in scan order.

    Only per-split counts are shuffled; the lines are numbered within their existing partitions.
    """
    lines = materialize(lines.withColumn("row_id", F.monotonically_increasing_id()))
    splits = lines.groupBy("file_name", "split").agg(
        F.max("row_id").alias("last_id"), F.count("*").alias("n_lines")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = splits.select(
        "file_name", "split", (last_line_no - F.col("last_id")).alias("shift")
    )
    joined = lookup_join(lines, offsets, ["file_name", "split"])
    return joined.selectExpr("file_name", "row_id + shift AS line_no", "line")

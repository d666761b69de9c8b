"""Point files: headerless text with one comma-separated point per line.

Lines are represented as DataFrames with columns ``line_id, file_name, line``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.geometry import has_valid_coordinates
from outskirts.functions.parsing import classify_line, parse_fields, parse_pair
from outskirts.operators.skew import lookup_join
from outskirts.sources import filesystem
from outskirts.sources.published import publish_files, read_published
from outskirts.sources.text_lines import (
    relative_file_name,
    number_lines,
    add_source_metadata,
)


class BadLineError(ValueError):
    """Raised in strict mode when a line cannot be parsed as a point."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a text file, a directory (recursively) or a glob pattern.

    ``file_name`` is relative to the directory. ``line_id`` is unique and increases within a file, but it is not
    a line number.
    """
    file_name = relative_file_name(spark, path, "point file or folder")
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return text_df.select(
        F.monotonically_increasing_id().alias("line_id"),
        file_name,
        F.col("value").alias("line"),
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, but ``line_id`` is the line number within the file, at the cost of an extra pass.

    LF, CRLF and CR are all treated as line terminators, so numbering matches a text editor.
    """
    file_name = relative_file_name(spark, path, "point file or folder")
    lines = number_lines(
        add_source_metadata(spark.read.text(path, recursiveFileLookup=True), file_name)
    )
    return lines.selectExpr("line_no AS line_id", "file_name", "line")


def parse_xy(lines: DataFrame) -> DataFrame:
    """Add ``x`` and ``y``, which are null unless the line contains exactly two numbers."""
    # Use a generator to parse each line once; a projection would be inlined into every downstream filter.
    return lines.select("*", F.inline(F.array(parse_pair("line"))))


def planar_points(lines: DataFrame) -> DataFrame:
    """Return ``line_id, file_name, x, y`` for lines that are valid 2D points."""
    return parse_xy(lines).filter(has_valid_coordinates()).drop("line")


def get_planar_rejects(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines from the output of ``parse_xy``, with the rejection reason in ``verdict``."""
    rejects = parsed.filter(~has_valid_coordinates()).drop("x", "y")
    return rejects.withColumn("verdict", classify_line("line", n_dims=2))


def split_points(
    lines: DataFrame, *, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split lines into valid points of any dimension (with ``coords``) and rejects (with ``verdict``).

    If ``strict`` is set, raise ``BadLineError`` for the first invalid line instead.
    """
    classified = lines.withColumn("verdict", classify_line("line"))
    rejects = classified.filter("verdict != 'ok'")
    if strict and (bad_row := rejects.orderBy("line_id").first()):
        raise BadLineError(
            f"line {bad_row.line_id} of {bad_row.file_name} is {bad_row.verdict}: {bad_row.line!r}"
        )
    points = classified.filter("verdict = 'ok'").withColumn(
        "coords", parse_fields("line")
    )
    return points.drop("line", "verdict"), rejects


def audit_lines(lines: DataFrame) -> DataFrame:
    """Return the line count and first line id per file and verdict."""
    verdict = F.when(has_valid_coordinates(), "ok").otherwise(
        classify_line("line", n_dims=2)
    )
    return (
        parse_xy(lines)
        .groupBy("file_name", verdict.alias("verdict"))
        .agg(F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )


class PointFolder:
    """Published point files, partitioned by source file name and readable with ``read_lines``.

    The partition key is a sanitized suffix of the file name plus a hash of the full name, so it is valid
    on any file system. The hidden ``_names`` lookup table maps partition keys back to file names.
    """

    _KEY = "concat(right(regexp_replace(file_name, '[^A-Za-z0-9.]+', '_'), 48), '-', left(sha2(file_name, 256), 32))"

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def write(self, points: DataFrame) -> None:
        """Overwrite the dataset with ``file_name, x, y`` rows. Doubles are written at full precision."""

        def write_files(staging_dir: str) -> None:
            # Rebalancing co-locates each file's points while still splitting a very large file across tasks.
            rebalanced = points.hint("rebalance", "file_name").selectExpr(
                "x", "y", f"{self._KEY} AS file"
            )
            rebalanced.write.partitionBy("file").csv(staging_dir)
            name_lookup = (
                points.select("file_name")
                .distinct()
                .selectExpr(f"{self._KEY} AS file", "file_name")
            )
            name_lookup.write.parquet(f"{staging_dir}/_names/table")

        publish_files(self._spark, self._path, write_files)

    def read(self) -> DataFrame:
        """Read the published points as ``file_name, x, y``."""
        points = read_published(
            self._spark, self._path, "x double, y double, file string", "csv"
        )
        name_lookup = self._spark.read.parquet(
            f"{filesystem.escape_glob(self._path)}/_names/table"
        )
        return lookup_join(points, name_lookup, ["file"]).select("file_name", "x", "y")

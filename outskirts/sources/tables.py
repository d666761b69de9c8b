"""Input tables, each stored as a Parquet file or directory named ``<name>.parquet`` in a shared data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.geometry import has_valid_coordinates

SCHEMAS = {
    "point_lines": "line_id bigint, file_name string, line string",
    "planar_points": "point_id bigint, x double, y double",
    "vector_points": "vector_id bigint, coords array<double>",
    "point_feed": "feed_id bigint, x double, y double, observed_at timestamp, received_at timestamp",
    "point_edits": (
        "edit_id bigint, point_id bigint, is_delete boolean, x double, y double, edited_at timestamp"
    ),
    "point_reviews": "review_id bigint, point_id bigint, is_anomaly boolean",
    "item_batches": "batch_id bigint, batch_time timestamp, payload array<string>",
    "item_log": "seq bigint, item string, endpoint string, sent_at timestamp, received_at timestamp",
    "center_sets": "center_id bigint, set_name string, x double, y double",
    "outlier_runs": "run_id bigint, d_arg string, m_arg string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, using its declared schema if it has one."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{table_name}.parquet")


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``point_id, x, y`` for the stored points with valid coordinates."""
    return read_table(spark, data_dir, "planar_points").filter(has_valid_coordinates())


def load_centers(spark: SparkSession, data_dir: str, set_name: str) -> DataFrame:
    """Load ``center_id, x, y`` for the centers in ``set_name`` with valid coordinates."""
    centers = read_table(spark, data_dir, "center_sets")
    return centers.filter(
        has_valid_coordinates() & (F.col("set_name") == set_name)
    ).drop("set_name")


def load_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the item log rows with a non-null item. The empty string is a valid item."""
    return read_table(spark, data_dir, "item_log").filter("item IS NOT NULL")


def vector_axes(n_dims: int) -> list[str]:
    """Return the coordinate column names produced by ``unpack_vectors``."""
    return [f"axis_{dim}" for dim in range(1, n_dims + 1)]


def is_vector(n_dims: int) -> Column:
    """Return whether ``coords`` contains exactly ``n_dims`` valid coordinates; never null."""
    is_valid = has_valid_coordinates(
        [f"get(coords, {index})" for index in range(n_dims)]
    )
    return F.size("coords").eqNullSafe(n_dims) & is_valid


def unpack_vectors(df: DataFrame, n_dims: int) -> DataFrame:
    """Filter to valid vectors and replace ``coords`` with one column per axis."""
    axis_cols = {
        axis: F.get("coords", index) for index, axis in enumerate(vector_axes(n_dims))
    }
    return df.filter(is_vector(n_dims)).withColumns(axis_cols).drop("coords")

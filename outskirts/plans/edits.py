"""Jobs that apply the edits table to a stored copy of the points and update the derived tables.

The copy is created on the first run with an ``output_dir``. Later runs merge into it idempotently,
so replayed edits have no effect.
"""

from pyspark.sql import DataFrame, SparkSession

from outskirts.operators.edits import PointStore, StoredCellCounts, StoredOutliers
from outskirts.plans.defaults import MAX_NEIGHBORS, RADIUS
from outskirts.sources.tables import load_points, read_table
from outskirts.workspace import new_scratch_path


def _open_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> PointStore:
    store = PointStore(spark, output_dir or new_scratch_path(spark, "store"))
    if store.table.version < 0:
        store.load(load_points(spark, data_dir))
    return store


def merge_point_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes, including late and duplicate edits, and return the stored points."""
    store = _open_store(spark, data_dir, output_dir)
    store.apply(read_table(spark, data_dir, "point_edits"))
    return store.points()


def update_cell_counts(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the stored cell counts from the edits and return the cells whose count changed."""
    counts = StoredCellCounts(_open_store(spark, data_dir, output_dir), radius)
    return counts.apply(read_table(spark, data_dir, "point_edits"))


def update_outliers(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    max_neighbors: int = MAX_NEIGHBORS,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the stored outlier set from the edits and return the points added to or removed from it."""
    outliers = StoredOutliers(
        _open_store(spark, data_dir, output_dir), radius, max_neighbors
    )
    return outliers.apply(read_table(spark, data_dir, "point_edits"))

"""A persistent point table that handles late and duplicate edits, with incrementally maintained materialized views."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.geometry import (
    BOUNDARY_TOLERANCE,
    XY_AXES,
    cell_index,
    explode_cells_within,
    has_valid_coordinates,
)
from outskirts.operators.grid import count_cells, with_cells, with_adjacent_cells
from outskirts.operators.outliers import exact_outliers
from outskirts.operators.skew import LookupTable
from outskirts.params import parse_positive_decimal
from outskirts.sources.stored_table import StoredTable
from outskirts.sources.tables import SCHEMAS
from outskirts.workspace import materialize, materialize_with_count


class PointStore:
    """Stores each point with the timestamp and id of its latest edit.

    Deleted points are kept as tombstones. An edit is applied only if its ``edited_at, edit_id`` is later than
    the stored pair, so applying edits is idempotent and independent of arrival order.
    """

    _SCHEMA = """point_id bigint, x double, y double, was_loaded boolean, edited_at timestamp,
        edit_id bigint, changed_in bigint, previous_x double, previous_y double"""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = StoredTable(
            spark, f"{folder}/points", self._SCHEMA, key=["point_id"]
        )
        self.ignored_edits = StoredTable(
            spark, f"{folder}/ignored_edits", SCHEMAS["point_edits"], key=["edit_id"]
        )

    def load(self, points: DataFrame) -> None:
        """Overwrite the point table with the given ``point_id, x, y`` rows."""
        null_edit_cols = {
            field.name: F.lit(None).cast(field.dataType)
            for field in self.table.schema.fields[4:]
        }
        self.table.replace(
            points.withColumn("was_loaded", F.lit(True)).withColumns(null_edit_cols)
        )

    def apply(self, edits: DataFrame) -> None:
        """Merge edits in one atomic upsert. Inserts and updates with invalid coordinates go to ``ignored_edits``."""
        is_valid = F.col("is_delete") | has_valid_coordinates()
        self.ignored_edits.upsert(edits.filter(~is_valid).dropDuplicates(["edit_id"]))
        latest_edit = F.max(F.struct("edited_at", "edit_id", "is_delete", *XY_AXES))
        version = self.table.version + 1
        changes, n_changes = materialize_with_count(
            edits.filter(is_valid)
            .groupBy("point_id")
            .agg(latest_edit.alias("edit"))
            .join(self.table.read(), "point_id", "left")
            .filter(
                "edit_id IS NULL OR (edit.edited_at, edit.edit_id) > (edited_at, edit_id)"
            )
            .selectExpr(
                "point_id",
                "if(edit.is_delete, NULL, edit.x) AS x",
                "if(edit.is_delete, NULL, edit.y) AS y",
                "coalesce(was_loaded, false) AS was_loaded",
                "edit.edited_at",
                "edit.edit_id",
                f"{version}L AS changed_in",
                "x AS previous_x",
                "y AS previous_y",
            )
        )
        if n_changes:
            self.table.upsert(changes, version)

    def points(self) -> DataFrame:
        """Return ``point_id, x, y, origin`` for non-deleted points; ``origin`` is ``kept``, ``updated`` or ``inserted``."""
        origin = (
            F.when(F.isnull("edit_id"), "kept")
            .when(F.col("was_loaded"), "updated")
            .otherwise("inserted")
        )
        return (
            self.table.read()
            .filter("x IS NOT NULL")
            .select("point_id", *XY_AXES, origin.alias("origin"))
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return the rows edited after both ``version`` and the latest ``load``."""
        return self.table.read().filter(F.col("changed_in") > version)


def _to_position_deltas(changes: DataFrame) -> DataFrame:
    """Return ``x, y, step``, where ``step`` is -1 at a point's previous position and +1 at its new position."""
    deltas = changes.selectExpr(
        "stack(2, previous_x, previous_y, -1L, x, y, 1L) AS (x, y, step)"
    )
    return deltas.filter("x IS NOT NULL")


class _MaterializedView(ABC):
    """A table derived from a ``PointStore``, stored under the source version it reflects."""

    # Schema of the change report returned by ``refresh``.
    REPORT: str

    def __init__(self, store: PointStore, table: StoredTable):
        self.store = store
        self.table = table

    def apply(self, edits: DataFrame) -> DataFrame:
        """Merge ``edits`` into the store, refresh the view, and return its changes since the last refresh.

        A call that fails between writing the store and writing the view is safe to retry.
        """
        if self.table.version < 0:
            self.refresh()
        self.store.apply(edits)
        return self.refresh()

    def refresh(self) -> DataFrame:
        """Sync the view with the store and return a change report, which is empty for the initial build.

        A single batch of edits is applied incrementally. After a ``load``, or when more than one version
        behind, the view is fully rebuilt.
        """
        store_version = self.store.table.version
        view_version = self.table.version
        if view_version < 0 <= store_version:
            self.table.replace(
                self._build(self.store.points().drop("origin")), store_version
            )
        elif view_version != store_version:
            changes = self.store.changes_since(view_version)
            if view_version == store_version - 1 and not changes.isEmpty():
                return self._patch(changes, store_version)
            self.table.replace(
                self._build(self.store.points().drop("origin")), store_version
            )
            return materialize(
                self._compare(self.table.read(view_version), self.table.read(), changes)
            )
        return self.store.spark.createDataFrame([], self.REPORT).limit(0)

    @abstractmethod
    def _compare(
        self, before: DataFrame, after: DataFrame, changes: DataFrame
    ) -> DataFrame:
        """Return the change report between two snapshots of the view, or of the same subset of it."""

    @abstractmethod
    def _build(self, points: DataFrame) -> DataFrame:
        """Compute the full view from ``points``."""

    @abstractmethod
    def _patch(self, changes: DataFrame, version: int) -> DataFrame:
        """Apply ``changes`` incrementally, write the result as ``version``, and return the change report."""


class StoredCellCounts(_MaterializedView):
    """Materialized view of occupied grid cells (``i, j, size``). Incremental updates never read unedited points."""

    REPORT = "i bigint, j bigint, size_before bigint, size_after bigint"

    def __init__(self, store: PointStore, radius: float):
        self._radius = parse_positive_decimal("radius", radius)
        path = f"{store.folder}/cell_counts_{self._radius}"
        super().__init__(
            store,
            StoredTable(
                store.spark, path, "i bigint, j bigint, size bigint", key=["i", "j"]
            ),
        )

    def _build(self, points: DataFrame) -> DataFrame:
        return count_cells(points, self._radius)

    def _compare(
        self, before: DataFrame, after: DataFrame, changes: DataFrame
    ) -> DataFrame:
        joined = before.toDF("i", "j", "size_before").join(
            after.toDF("i", "j", "size_after"), ["i", "j"], "full"
        )
        return joined.fillna(0).filter("size_before != size_after")

    def _patch(self, changes: DataFrame, version: int) -> DataFrame:
        deltas = (
            with_cells(_to_position_deltas(changes), self._radius)
            .groupBy("i", "j")
            .agg(F.sum("step").alias("step"))
        )
        report = materialize(
            deltas.filter("step != 0")
            .join(self.table.read(), ["i", "j"], "left")
            .selectExpr(
                "i",
                "j",
                "coalesce(size, 0) AS size_before",
                "coalesce(size, 0) + step AS size_after",
            )
        )
        self.table.upsert(
            report.withColumnRenamed("size_after", "size"),
            version,
            delete_if=F.expr("size = 0"),
        )
        return report


class StoredOutliers(_MaterializedView):
    """Materialized view of exact outliers (``point_id, x, y, n_neighbors``).

    Incremental updates recount neighbors only near the edited points.
    """

    REPORT = (
        "point_id bigint, transition string, n_neighbors bigint, was_edited boolean"
    )

    def __init__(self, store: PointStore, radius: float, max_neighbors: int):
        self._radius = parse_positive_decimal("radius", radius)
        self._max_neighbors = max_neighbors
        path = f"{store.folder}/outliers_{self._radius}_{max_neighbors}"
        schema = "point_id bigint, x double, y double, n_neighbors bigint"
        super().__init__(
            store, StoredTable(store.spark, path, schema, key=["point_id"])
        )

    def _build(self, points: DataFrame) -> DataFrame:
        return exact_outliers(points, self._radius, self._max_neighbors)

    def _patch(self, changes: DataFrame, version: int) -> DataFrame:
        side = self._radius + BOUNDARY_TOLERANCE
        exploded_x = _to_position_deltas(changes).withColumn(
            "i", explode_cells_within("x", self._radius, side)
        )
        affected_cells = exploded_x.select(
            "i", explode_cells_within("y", self._radius, side).alias("j")
        )
        cell_lookup = LookupTable(with_adjacent_cells(affected_cells))

        def filter_near_edits(df: DataFrame) -> DataFrame:
            gridded = df.withColumns(
                {"i": cell_index("x", side), "j": cell_index("y", side)}
            )
            return cell_lookup.join(gridded, ["i", "j"]).drop("i", "j")

        after = materialize(
            self._build(
                materialize(filter_near_edits(self.store.points().drop("origin")))
            ).filter("is_affected")
        )
        before = materialize(filter_near_edits(self.table.read()).filter("is_affected"))
        updates = after.join(before.select("point_id"), "point_id", "full")
        self.table.upsert(updates, version, delete_if=F.isnull("n_neighbors"))
        return self._compare(before, after, changes)

    def _compare(
        self, before: DataFrame, after: DataFrame, changes: DataFrame
    ) -> DataFrame:
        return (
            after.join(
                before.selectExpr("point_id", "n_neighbors AS n_before"),
                "point_id",
                "full",
            )
            .filter("n_neighbors IS NULL OR n_before IS NULL")
            .join(changes.select("point_id", "edit_id"), "point_id", "left")
            .selectExpr(
                "point_id",
                "if(n_before IS NULL, 'entered', 'left') AS transition",
                "coalesce(n_neighbors, n_before) AS n_neighbors",
                "edit_id IS NOT NULL AS was_edited",
            )
        )

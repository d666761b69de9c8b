"""Streaming jobs over ``point_feed`` whose results do not depend on arrival order.

Rows are deduplicated by ``feed_id``, and those with invalid coordinates are appended to ``quarantine``.
"""

import math
from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.geometry import XY_AXES, cell_index, has_valid_coordinates
from outskirts.functions.times import utc_date
from outskirts.operators import grid
from outskirts.operators.assignment import (
    assign_to_centers,
    compute_cluster_extents,
    compute_covering_radius,
)
from outskirts.operators.ball_sizes import NeighborCounter
from outskirts.operators.kcenter import select_two_stage_centers
from outskirts.operators.skew import LookupTable, salted_join
from outskirts.operators.tiles import (
    TILE,
    replicate_cells_to_tiles,
    build_region_filter,
    region_id,
)
from outskirts.params import DEFAULT_SEED, parse_positive_decimal, parse_positive_int
from outskirts.sources.tables import SCHEMAS
from outskirts.streaming.job import StreamJob, deduplicate_by_id
from outskirts.workspace import materialize


class _FeedJob(StreamJob):
    stateful = True

    def __init__(self, spark: SparkSession, folder: str, **settings: object):
        super().__init__(spark, folder, **settings)
        self.quarantine = self._table("quarantine", SCHEMAS["point_feed"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_by_id(stream, "feed_id", "received_at")

    def absorb(self, batch: DataFrame, version: int) -> None:
        self.quarantine.append(batch.filter(~has_valid_coordinates()), version)
        self._absorb_points(batch.filter(has_valid_coordinates()), version)

    @abstractmethod
    def _absorb_points(self, points: DataFrame, version: int) -> None:
        """Process new, valid feed rows and commit the results to the job's tables as ``version``."""


class GridOutliersJob(_FeedJob):
    """Maintains per-cell point counts in ``cells``, and the sure-outlier and uncertain cells in ``flagged``.

    Each batch upserts the cells it affects, and only the surrounding tiles are reclassified.
    ``cells`` is clustered by region, so files for other regions are skipped.
    """

    # Cells are reclassified in tiles of 16 x 16.
    TILE_BITS = 4

    # A region has 512 x 512 cells.
    REGION_WIDTH_BITS = 9

    def __init__(
        self, spark: SparkSession, folder: str, radius: float, max_neighbors: int
    ):
        super().__init__(
            spark, folder, radius=float(radius), max_neighbors=max_neighbors
        )
        self._radius = parse_positive_decimal("radius", radius)
        self._max_neighbors = parse_positive_int("max_neighbors", max_neighbors)
        self.cells = self._table(
            "cells",
            "region int, i bigint, j bigint, size bigint",
            key=["region", "i", "j"],
            cluster_by=["region"],
        )
        self.flagged = self._table(
            "flagged",
            "i bigint, j bigint, size bigint, n3 bigint, n7 bigint, status string",
            key=["i", "j"],
        )

    def _absorb_points(self, points: DataFrame, version: int) -> None:
        batch_counts = materialize(
            grid.count_cells(points, self._radius).withColumnRenamed("size", "n_added")
        )
        affected_tiles = replicate_cells_to_tiles(
            batch_counts, self.TILE_BITS, grid.OUTER_MARGIN
        ).select(*TILE)
        tiles = LookupTable(grid.with_adjacent_cells(affected_tiles))
        region_filter = build_region_filter(
            tiles.rows, region_id(TILE, self.REGION_WIDTH_BITS - self.TILE_BITS)
        )

        batch_counts = batch_counts.withColumn(
            "region", region_id(["i", "j"], self.REGION_WIDTH_BITS)
        )
        joined = batch_counts.join(
            self.cells.read(version - 1).filter(region_filter), self.cells.key, "left"
        )
        self.cells.upsert(
            joined.withColumn("size", F.expr("coalesce(size, 0) + n_added")), version
        )

        tile_cols = {
            "tile_i": F.shiftright("i", self.TILE_BITS),
            "tile_j": F.shiftright("j", self.TILE_BITS),
        }
        nearby = tiles.join(
            self.cells.read(version).filter(region_filter).withColumns(tile_cols),
            TILE,
            "left_semi",
        )
        classified = grid.with_status(
            grid.with_block_sums(nearby.drop(*TILE, "region")), self._max_neighbors
        )
        affected_cells = classified.withColumns(tile_cols).join(
            tiles.rows.filter("is_affected"), TILE, "left_semi"
        )
        self.flagged.upsert(
            affected_cells, version, delete_if=F.expr("status = 'inlier'")
        )


class ScorePointsJob(_FeedJob):
    """Appends feed points that are outliers relative to ``stored_points`` to the ``flagged`` table.

    The stored points are indexed once per job instance, and each batch reads only the regions it needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stored_points: DataFrame,
        radius: float,
        max_neighbors: int,
    ):
        super().__init__(
            spark, folder, radius=float(radius), max_neighbors=max_neighbors
        )
        self._max_neighbors = parse_positive_int("max_neighbors", max_neighbors)
        self._counter = NeighborCounter(stored_points, radius, stored=True)
        self.flagged = self._table(
            "flagged", "feed_id bigint, x double, y double, n_neighbors bigint"
        )

    def _absorb_points(self, points: DataFrame, version: int) -> None:
        neighbor_counts = salted_join(
            points.select("feed_id", *XY_AXES),
            self._counter.count_around(points),
            XY_AXES,
        )
        counts_with_self = neighbor_counts.withColumn(
            "n_neighbors", F.col("n_neighbors") + 1
        )
        self.flagged.append(
            counts_with_self.filter(F.col("n_neighbors") <= self._max_neighbors),
            version,
        )


class CenterRadiusJob(_FeedJob):
    """Maintains the point count and maximum distance per center and UTC date in ``daily``.

    Rows with a null ``observed_at`` are skipped. Late rows update their event date, however old it is.
    """

    def __init__(self, spark: SparkSession, folder: str, centers: DataFrame):
        super().__init__(spark, folder)
        self._centers = centers
        self.daily = self._table(
            "daily",
            "observed_date date, center_id bigint, n_points bigint, radius double",
            key=["observed_date", "center_id"],
        )

    def _absorb_points(self, points: DataFrame, version: int) -> None:
        keys = self.daily.key
        dated = points.filter("observed_at IS NOT NULL").withColumn(
            "observed_date", utc_date("observed_at")
        )
        previous = self.daily.read(version - 1).selectExpr(
            *keys, "n_points AS n_before", "radius AS radius_before"
        )
        joined = compute_cluster_extents(
            assign_to_centers(dated, self._centers), *keys
        ).join(previous, keys, "left")
        self.daily.upsert(
            joined.selectExpr(
                *keys,
                "n_points + coalesce(n_before, 0) AS n_points",
                "greatest(radius, radius_before) AS radius",
            ),
            version,
        )


class KCenterJob(_FeedJob):
    """Writes up to ``k`` feed points to ``centers``, with a ``radius_bound`` within which they cover all points.

    The ``candidates`` state table holds one point per occupied grid cell. The cell side is a power of two, at
    most an eighth of the covering radius, and never shrinks. Cells are nested, so the error stays within one
    cell diagonal regardless of the number of batches, and ``k`` discs intersect at most ``34 * 34 * k`` cells.
    The bound is the two-stage radius plus that diagonal, which is less than five times the optimal radius.
    """

    # Cell sides are stored as base-2 exponents. This sentinel means positions are exact.
    EXACT = -2_000

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int,
        n_groups: int = 64,
        seed: int = DEFAULT_SEED,
    ):
        super().__init__(spark, folder, k=k)
        self._k = parse_positive_int("k", k)
        self._n_groups = parse_positive_int("n_groups", n_groups)
        self._seed = seed
        self.candidates = self._table(
            "candidates", "feed_id bigint, x double, y double"
        )
        self.centers = self._table(
            "centers",
            "feed_id bigint, x double, y double, n_points bigint, radius_bound double",
        )

    def _absorb_points(self, points: DataFrame, version: int) -> None:
        n_new = points.count()
        if n_new == 0:
            return
        exponent = self.candidates.mark(as_of=version - 1, default=self.EXACT)
        candidates = points.select("feed_id", *XY_AXES).union(
            self.candidates.read(version - 1)
        )
        centers = select_two_stage_centers(
            candidates, self._k, self._n_groups, "feed_id", seed=self._seed
        )
        radius = compute_covering_radius(candidates, centers)

        n_points = self.centers.mark(as_of=version - 1) + n_new
        radius_bound = radius + math.ldexp(1.5, exponent)
        metric_cols = {
            "n_points": F.lit(n_points).cast("bigint"),
            "radius_bound": F.lit(radius_bound),
        }
        self.centers.replace(centers.withColumns(metric_cols), version, mark=n_points)

        if radius > 0:
            exponent = max(exponent, math.floor(math.log2(radius / 8)))
        self.candidates.replace(
            self._one_per_cell(candidates, exponent), version, mark=exponent
        )

    def _one_per_cell(self, points: DataFrame, exponent: int) -> DataFrame:
        side = math.ldexp(1, exponent)
        # At 2**53 or more cells from the origin, each double has its own cell and the index could overflow.
        cell_cols = [
            F.when(
                F.abs(axis) < side * 2**53, cell_index(axis, side) * side
            ).otherwise(F.col(axis))
            for axis in XY_AXES
        ]
        return (
            points.groupBy(*cell_cols)
            .agg(F.min(F.struct("feed_id", *XY_AXES)).alias("first"))
            .select("first.*")
        )

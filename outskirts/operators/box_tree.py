"""Spatial index for queries unsuited to a fixed grid: unbounded nearest-neighbor search and counts in dense areas.

Positions are sorted in Z-order. Each run of ``FANOUT`` positions gets a bounding box, each run of
``FANOUT`` boxes gets a parent box, and so on. Each level is a table, and a search joins its probes
to the levels from the top down, pruning boxes that cannot affect the result. Since boxes are split
by count rather than by area, the depth is logarithmic for any point distribution.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outskirts.functions.geometry import (
    XY_AXES,
    bounding_box,
    max_distance_to_box,
    min_distance_to_box,
)
from outskirts.functions.literals import explode_values
from outskirts.operators.ordering import with_row_index
from outskirts.operators.skew import salted_join, lookup_join, spread
from outskirts.workspace import materialize, materialize_with_metrics

FANOUT_BITS = 4
FANOUT = 2**FANOUT_BITS
MAX_ROOTS = 4

# The level at which ``cover`` stops descending. Its boxes, with 4,096 positions each, are called blocks.
BLOCK_LEVEL = 3

# Levels with more entries than this use a salted shuffle join instead of a broadcast join.
MAX_BROADCAST_ENTRIES = 250_000

# The Z-order curve covers coordinates whose absolute value is below this limit.
_CURVE_EXTENT = 2**30

# Applying these shifts and masks in order moves bit b of a 32-bit number to bit 2b.
_BIT_SPREAD = {
    16: 0x0000FFFF0000FFFF,
    8: 0x00FF00FF00FF00FF,
    4: 0x0F0F0F0F0F0F0F0F,
    2: 0x3333333333333333,
    1: 0x5555555555555555,
}


def _with_z_order(points: DataFrame, x: str, y: str) -> DataFrame:
    """Add ``_z_whole`` and ``_z_fraction``: the Morton codes of the coordinates' integer and fractional parts."""
    parts = {
        f"_{name}_whole": f"floor({axis}) + {_CURVE_EXTENT}"
        for name, axis in (("x", x), ("y", y))
    }
    parts |= {
        f"_{name}_fraction": f"floor({axis} * {2**31}) & {2**31 - 1}"
        for name, axis in (("x", x), ("y", y))
    }
    encoded = points.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in parts.items())
    )
    for shift, mask in _BIT_SPREAD.items():
        spread_exprs = [
            f"({name} | ({name} << {shift})) & {mask} AS {name}" for name in parts
        ]
        encoded = encoded.selectExpr(*points.columns, *spread_exprs)
    return encoded.selectExpr(
        *points.columns,
        "2 * _x_whole + _y_whole AS _z_whole",
        "2 * _x_fraction + _y_fraction AS _z_fraction",
    )


class BoxTree:
    """A hierarchy of bounding boxes over distinct positions, each with an id and a ``weight``.

    If ``by`` is given, a probe only matches positions with the same values in those columns.
    Probes must be distinct rows that have the ``axes`` and ``by`` columns.
    """

    def __init__(
        self,
        positions: DataFrame,
        id_col: str,
        axes: Sequence[str] = XY_AXES,
        by: Sequence[str] = (),
    ):
        self._axes = list(axes)
        self._by = list(by)
        keyed = _with_z_order(
            positions.select(*by, *axes, id_col, "weight"), axes[0], axes[-1]
        )
        indexed, self.n_positions = with_row_index(
            keyed, [*by, "_z_whole", "_z_fraction", *axes], "_entry"
        )

        self._depth = 1
        while self.n_positions > MAX_ROOTS * FANOUT**self._depth:
            self._depth += 1
        bounds = [
            f"{axis} AS {bound}_{axis}" for axis in axes for bound in ("min", "max")
        ]
        self._levels = [
            indexed.selectExpr(
                *by, "_entry", *bounds, "weight AS _weight", f"{id_col} AS _id"
            )
        ]
        self._sizes = [self.n_positions]
        self.members = indexed.selectExpr(
            id_col, *axes, "weight", f"_entry >> {BLOCK_LEVEL * FANOUT_BITS} AS block"
        )
        self.blocks = self.members.drop(id_col)
        self._numbered = indexed

        levels = range(1, max(self._depth, BLOCK_LEVEL + 1))
        boxes, level_sizes = materialize_with_metrics(
            indexed.withColumn("_level", explode_values(levels))
            .groupBy(
                *self._by,
                "_level",
                F.expr(f"_entry >> (_level * {FANOUT_BITS})").alias("_entry"),
            )
            .agg(*bounding_box(self._axes), F.sum("weight").alias("_weight")),
            **{
                f"level_{level}": F.expr(f"count_if(_level = {level})")
                for level in levels
            },
        )
        self._levels += [
            boxes.filter(f"_level = {level}").drop("_level") for level in levels
        ]
        self._sizes += [level_sizes[f"level_{level}"] for level in levels]

    def kth_nearest(
        self, probes: DataFrame, k: int = 1, within: float = math.inf
    ) -> DataFrame:
        """Add ``nearest_id`` and ``distance`` for the position of each probe's k-th nearest point.

        Distance ties are broken by lowest id. Probes with fewer than ``k`` points ``within`` the
        given distance are dropped.
        """
        # Hash partitioning keeps each probe's boxes in one partition through all broadcast levels.
        probes = spread(
            probes.withColumn("_hash", F.xxhash64(*probes.columns)), "_hash"
        )
        probe_cols = ["_hash", *probes.columns[:-1]]
        probe_window = Window.partitionBy(*probe_cols)
        # The farthest corner of any box with at least k points bounds the k-th nearest distance.
        upper_bound = F.min(
            F.when(F.col("_weight") >= k, max_distance_to_box(self._axes))
        ).over(probe_window)
        frontier = self._at_roots(probes, self._depth).withColumn(
            "_limit", F.lit(float(within))
        )
        for level in range(self._depth - 1, 0, -1):
            frontier = (
                self._open(frontier, level)
                .filter("_gap <= _limit")
                .withColumn("_limit", F.least("_limit", upper_bound))
                .filter("_gap <= _limit")
                .select(*probe_cols, "_limit", F.col("_entry").alias("_parent"))
            )
        return (
            self._open(frontier, 0)
            .filter("_gap <= _limit")
            .withColumn(
                "_so_far", F.sum("_weight").over(probe_window.orderBy("_gap", "_id"))
            )
            .filter(f"_so_far >= {k} AND _so_far - _weight < {k}")
            .selectExpr(*probe_cols[1:], "_id AS nearest_id", "_gap AS distance")
        )

    def cover(self, probes: DataFrame, radius: float) -> tuple[DataFrame, DataFrame]:
        """Find the boxes fully within ``radius`` of each probe and the ``blocks`` that cross the search boundary.

        Returns two DataFrames: the probe columns with ``weight`` for contained boxes, and the probe columns
        with ``block`` for boundary blocks.
        """
        probe_cols = probes.columns
        boundary_entry = F.when(
            max_distance_to_box(self._axes) > radius, F.col("_entry")
        )
        depth = max(self._depth, BLOCK_LEVEL + 1)
        frontier = self._at_roots(probes, depth)
        contained = []
        for level in range(depth - 1, BLOCK_LEVEL - 1, -1):
            in_range = self._open(frontier, level).filter(F.col("_gap") <= radius)
            boxes = materialize(
                in_range.select(
                    *probe_cols,
                    boundary_entry.alias("_parent"),
                    F.col("_weight").alias("weight"),
                )
            )
            contained.append(boxes.filter("_parent IS NULL").drop("_parent"))
            frontier = boxes.filter("_parent IS NOT NULL").drop("weight")
        return reduce(DataFrame.union, contained), frontier.withColumnRenamed(
            "_parent", "block"
        )

    def blocks_within(self, probes: DataFrame, reach: str) -> DataFrame:
        """Pair each probe with every ``block`` whose bounding box intersects the search radius in column ``reach``."""
        depth = max(self._depth, BLOCK_LEVEL + 1)
        frontier = self._at_roots(probes, depth)
        for level in range(depth - 1, BLOCK_LEVEL - 1, -1):
            in_range = self._open(frontier, level).filter(f"_gap <= {reach}")
            frontier = in_range.select(
                *probes.columns, F.col("_entry").alias("_parent")
            )
        return frontier.withColumnRenamed("_parent", "block")

    def reaching_out(self, members: DataFrame, reach: str) -> DataFrame:
        """Return the ``members`` that may have a neighbor in another ``block`` within the distance in column ``reach``.

        Every point in a square has a Z-order key between those of its lower and upper corners. If both corner
        keys fall inside one block's key range, the square contains no positions from other blocks.
        """
        sort_key = F.struct(*self._by, "_z_whole", "_z_fraction")
        block_bits = BLOCK_LEVEL * FANOUT_BITS
        block_ranges = (
            self._numbered.filter(
                f"(_entry + 1) % {2**block_bits} <= 1 OR _entry = {self.n_positions - 1}"
            )
            .groupBy(F.expr(f"_entry >> {block_bits}").alias("block"))
            .agg(F.min(sort_key).alias("_first"), F.max(sort_key).alias("_last"))
        )
        curve_axes = self._axes[0], self._axes[-1]
        # Pad the square slightly beyond the search radius to allow for rounding and underflow in distances.
        half_side = f"({reach} * 1.000001d + 1e-100d)"
        is_in_extent = " AND ".join(
            f"abs({axis}) + {half_side} < {_CURVE_EXTENT}" for axis in curve_axes
        )
        squares = members
        for name, sign in (("_lowest", "-"), ("_highest", "+")):
            corner = [
                f"if({is_in_extent}, {axis} {sign} {half_side}, 0d)"
                for axis in curve_axes
            ]
            squares = _with_z_order(squares, *corner).select(
                *squares.columns, sort_key.alias(name)
            )
        is_within_block = F.expr(
            f"{is_in_extent} AND _first < _lowest AND _highest < _last"
        )
        return (
            lookup_join(squares, block_ranges, ["block"])
            .filter(~is_within_block)
            .select(*members.columns)
        )

    def _at_roots(self, probes: DataFrame, depth: int) -> DataFrame:
        last_root = max(self.n_positions - 1, 0) // FANOUT**depth
        return probes.withColumn(
            "_parent", F.expr(f"explode(sequence(0L, {last_root}L))")
        )

    def _open(self, frontier: DataFrame, level: int) -> DataFrame:
        """Expand each (probe, box) pair to the box's children at ``level``, adding their minimum distance as ``_gap``."""
        entries = self._levels[level].withColumn(
            "_parent", F.shiftright("_entry", FANOUT_BITS)
        )
        join_keys = [*self._by, "_parent"]
        if self._sizes[level] <= MAX_BROADCAST_ENTRIES:
            children = frontier.join(F.broadcast(entries), join_keys)
        else:
            children = salted_join(materialize(frontier), entries, join_keys)
        return children.withColumn("_gap", min_distance_to_box(self._axes))

"""Spatial partitioning into square tiles, for operations that need each point colocated with its neighbors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.functions.geometry import (
    cell_index,
    explode_cells_within,
    explode_tiles_within,
)
from outskirts.operators.skew import find_oversized_keys

TILE = ["tile_i", "tile_j"]

# A tile with more rows than this is split into 8 x 8 subtiles.
MAX_TILE_ROWS = 200_000
PART_BITS = 3
PART = ["part_i", "part_j"]
WHOLE = -(2**63)

# Region ids wrap around after 64 regions along each axis.
REGION_BITS = 6


def add_tile_index(points: DataFrame, side: float) -> DataFrame:
    """Add the ``tile_i, tile_j`` index of the tile containing each point."""
    return points.withColumns(
        {"tile_i": cell_index("x", side), "tile_j": cell_index("y", side)}
    )


def is_home_tile(side: float) -> Column:
    """Return whether a replica from ``replicate_points_to_tiles`` is in the tile that contains the point."""
    return (F.col("tile_i") == cell_index("x", side)) & (
        F.col("tile_j") == cell_index("y", side)
    )


def replicate_points_to_tiles(
    points: DataFrame, side: float, margin: float
) -> DataFrame:
    """Replicate each point to every tile within distance ``margin`` of it."""
    with_tile_i = points.withColumn("tile_i", explode_cells_within("x", margin, side))
    return with_tile_i.withColumn("tile_j", explode_cells_within("y", margin, side))


def replicate_cells_to_tiles(
    cells: DataFrame, tile_bits: int, margin: int
) -> DataFrame:
    """Replicate each ``i, j`` row to every tile within ``margin`` cells. Tiles are ``2**tile_bits`` cells wide."""
    with_tile_i = cells.withColumn(
        "tile_i", explode_tiles_within("i", margin, tile_bits)
    )
    return with_tile_i.withColumn(
        "tile_j", explode_tiles_within("j", margin, tile_bits)
    )


class DenseTiles:
    """Detects and splits tiles that hold too many rows for one task."""

    def __init__(self, tiled_df: DataFrame):
        self._dense = find_oversized_keys(tiled_df, TILE, MAX_TILE_ROWS)

    def split(self, tiled_df: DataFrame, part_exprs: Sequence[Column]) -> DataFrame:
        """Add the ``PART`` subtile columns, set to the sentinel ``WHOLE`` outside dense tiles.

        ``part_exprs`` produce one or more indexes per row along each axis, on a grid ``PART_BITS`` bits finer.
        """
        unsplit_df = tiled_df.withColumns(dict.fromkeys(PART, F.lit(WHOLE)))
        if self._dense.is_empty:
            return unsplit_df
        split_df = self._dense.join(tiled_df, TILE, "left_semi")
        for tile_col, part_col, part_expr in zip(TILE, PART, part_exprs, strict=True):
            split_df = split_df.withColumn(part_col, part_expr).filter(
                f"{part_col} >> {PART_BITS} = {tile_col}"
            )
        return self._dense.join(unsplit_df, TILE, "left_anti").unionByName(split_df)


def region_id(indexes: Sequence[str], width_bits: int) -> Column:
    """Return a compact id for the square region, ``2**width_bits`` cells or tiles wide, containing an index pair."""
    i, j = (f"(({index} >> {width_bits}) & {2**REGION_BITS - 1})" for index in indexes)
    return F.expr(f"int(({i} << {REGION_BITS}) + {j})")


def build_region_filter(df: DataFrame, region_expr: Column) -> Column:
    """Build a predicate matching the regions in ``df``. It enables data skipping on files sorted by ``region``."""
    region_ids = [row[0] for row in df.select(region_expr).distinct().collect()]
    return F.expr(
        f"region IN ({', '.join(map(str, region_ids))})" if region_ids else "false"
    )

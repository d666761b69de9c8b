"""Hot spot detection by frequent item counting over grid cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.functions.geometry import XY_AXES
from outskirts.operators.frequent import frequent_items
from outskirts.operators.grid import with_cells
from outskirts.operators.skew import lookup_join


def find_frequent_cells(points: DataFrame, radius: float, phi: float) -> DataFrame:
    """Find the cells that contain at least a fraction ``phi`` of the points.

    Returns ``i, j, size, n_positions, top_x, top_y, top_count``. The most frequent position (ties broken
    by lowest ``x``, then ``y``) helps distinguish a repeated default value from a real cluster.
    """
    binned_points = with_cells(points.select(*XY_AXES), radius)
    frequent_cells = frequent_items(
        binned_points.select(F.struct("i", "j").alias("item")), phi
    ).select("item.*")
    return (
        lookup_join(binned_points, frequent_cells, ["i", "j"])
        .groupBy("i", "j", *XY_AXES)
        .count()
        .groupBy("i", "j")
        .agg(
            F.sum("count").alias("size"),
            F.count("*").alias("n_positions"),
            F.min(F.struct(-F.col("count"), *XY_AXES)).alias("top"),
            F.max("count").alias("top_count"),
        )
        .selectExpr(
            "i",
            "j",
            "size",
            "n_positions",
            "top.x AS top_x",
            "top.y AS top_y",
            "top_count",
        )
    )

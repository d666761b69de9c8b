"""Jobs that summarize the stored points by grid cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.geometry import XY_AXES, bounding_box, has_valid_coordinates
from outskirts.functions.parsing import parse_positive_decimal, parse_positive_integer
from outskirts.operators import ball_sizes, grid, hot_spots
from outskirts.plans.defaults import MAX_NEIGHBORS, RADIUS, TOP_ROWS
from outskirts.sources.published import publish
from outskirts.sources.tables import load_points, read_table
from outskirts.workspace import new_scratch_path


def point_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, rejected and distinct-position counts and the bounding box, to help choose a radius."""
    points = read_table(spark, data_dir, "planar_points")
    positions = points.groupBy(
        *(F.when(has_valid_coordinates(), F.col(axis)).alias(axis) for axis in XY_AXES)
    ).count()
    return positions.agg(
        F.expr("coalesce(sum(count) FILTER (WHERE x IS NOT NULL), 0) AS n_points"),
        F.expr("coalesce(sum(count) FILTER (WHERE x IS NULL), 0) AS n_rejected"),
        F.count("x").alias("n_positions"),
        *bounding_box(),
    )


def assign_cells(
    spark: SparkSession, data_dir: str, radius: float = RADIUS
) -> DataFrame:
    """Assign each point to its grid cell."""
    return grid.with_cells(load_points(spark, data_dir), radius)


def cell_counts(
    spark: SparkSession, data_dir: str, radius: float = RADIUS
) -> DataFrame:
    """Count the points in each non-empty cell."""
    return grid.count_cells(load_points(spark, data_dir), radius)


def cell_neighborhoods(
    spark: SparkSession, data_dir: str, radius: float = RADIUS
) -> DataFrame:
    """Count the points in the 3x3 and 7x7 neighborhoods of each non-empty cell."""
    return grid.compute_neighborhood_counts(load_points(spark, data_dir), radius)


def classify_cells(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Classify each non-empty cell as inlier, sure outlier or uncertain from its neighborhood counts."""
    return grid.with_status(cell_neighborhoods(spark, data_dir, radius), max_neighbors)


def approx_outliers(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Compute bounds on the outlier count without calculating distances."""
    return grid.compute_outlier_bounds(
        cell_neighborhoods(spark, data_dir, radius), max_neighbors
    )


def smallest_cells(
    spark: SparkSession, data_dir: str, radius: float = RADIUS, limit: int = TOP_ROWS
) -> DataFrame:
    """Return the non-empty cells with the fewest points."""
    return grid.smallest_cells(cell_counts(spark, data_dir, radius), limit)


def label_points(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    max_neighbors: int = MAX_NEIGHBORS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each point with its cell and cell status, partitioned by status, overwriting existing labels."""
    labeled = grid.label_points(load_points(spark, data_dir), radius, max_neighbors)
    labels = labeled.select("point_id", *XY_AXES, "i", "j", "status")
    return publish(
        labels, output_dir or new_scratch_path(spark, "labels"), partition_by=["status"]
    )


def grid_outlier_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each requested run's string arguments and compute grid-based outlier bounds for the valid runs."""
    runs = read_table(spark, data_dir, "outlier_runs").select(
        "run_id",
        parse_positive_decimal("d_arg").alias("radius"),
        parse_positive_integer("m_arg").alias("max_neighbors"),
    )
    bounds = grid.compute_bounds_for_requests(
        load_points(spark, data_dir), runs.dropna()
    )
    validation_status = (
        F.when(F.isnull("radius"), "bad_d")
        .when(F.isnull("max_neighbors"), "bad_m")
        .otherwise("ok")
    )
    runs_with_bounds = runs.join(bounds, ["radius", "max_neighbors"], "left")
    return runs_with_bounds.select(
        "run_id", validation_status.alias("verdict"), "n_sure", "n_uncertain"
    )


def frequent_cells(
    spark: SparkSession, data_dir: str, radius: float = RADIUS, phi: float = 0.0015
) -> DataFrame:
    """Find cells containing at least a fraction ``phi`` of all points, each with its most frequent position."""
    return hot_spots.find_frequent_cells(load_points(spark, data_dir), radius, phi)


def approx_ball_sizes(
    spark: SparkSession, data_dir: str, radius: float = 100.0, tolerance: float = 0.1
) -> DataFrame:
    """Estimate each point's neighbor count when the radius is too large for pairwise counting."""
    estimates = ball_sizes.with_approx_neighbor_counts(
        load_points(spark, data_dir), radius, tolerance
    )
    return estimates.select("point_id", "est_neighbors")

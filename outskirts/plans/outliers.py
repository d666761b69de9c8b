"""Jobs that find, explain and tune exact distance-based outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.geometry import has_valid_coordinates
from outskirts.functions.times import HOUR_MICROS
from outskirts.operators import (
    ball_sizes,
    density,
    isolation,
    local_density,
    neighbors,
    outliers,
    peeling,
    tuning,
)
from outskirts.plans.defaults import MAX_NEIGHBORS, RADIUS, TOP_ROWS
from outskirts.sources.tables import load_points, read_table


def radius_pairs(spark: SparkSession, data_dir: str, radius: float = 2.0) -> DataFrame:
    """Return the pairs of positions within ``radius``, grouping points with equal coordinates into one position."""
    return neighbors.radius_pairs(load_points(spark, data_dir), radius)


def neighbor_counts(
    spark: SparkSession, data_dir: str, radius: float = RADIUS
) -> DataFrame:
    """Compute each point's exact neighbor count within ``radius`` as a density score."""
    return ball_sizes.with_exact_neighbor_counts(
        load_points(spark, data_dir), radius
    ).select("point_id", "n_neighbors")


def exact_outliers(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Return every point with at most ``max_neighbors`` points within ``radius``, including itself."""
    return outliers.exact_outliers(load_points(spark, data_dir), radius, max_neighbors)


def exact_outlier_count(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Count the exact outliers."""
    return exact_outliers(spark, data_dir, radius, max_neighbors).agg(
        F.count("*").alias("n_outliers")
    )


def top_outliers(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    max_neighbors: int = MAX_NEIGHBORS,
    limit: int = TOP_ROWS,
) -> DataFrame:
    """Return the outliers with the fewest neighbors, breaking ties by lowest ID."""
    return outliers.get_top_outliers(
        exact_outliers(spark, data_dir, radius, max_neighbors), limit, ["point_id"]
    )


def resolve_uncertain_points(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Compute exact neighbor counts for the points in uncertain grid cells."""
    return outliers.resolve_uncertain(
        load_points(spark, data_dir), radius, max_neighbors
    )


def isolated_events(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Find outlier events, using hours since 2024-01-01 as x and the event value as y."""
    events = read_table(spark, data_dir, "events")
    is_timestamp_ltz = dict(events.dtypes)["ts"] == "timestamp"
    origin = (
        "TIMESTAMP_LTZ'2024-01-01 00:00:00Z'"
        if is_timestamp_ltz
        else "TIMESTAMP_NTZ'2024-01-01 00:00:00'"
    )
    event_columns = ["event_id", "user_id", "event_type", "value"]
    points = events.selectExpr(
        *event_columns,
        f"timestampdiff(MICROSECOND, {origin}, ts) / {HOUR_MICROS}d AS x",
        "value AS y",
    )
    return outliers.exact_outliers(
        points.filter(has_valid_coordinates()), radius, max_neighbors
    ).select(*event_columns, "n_neighbors")


def most_isolated_points(
    spark: SparkSession,
    data_dir: str,
    max_neighbors: int = MAX_NEIGHBORS,
    limit: int = 100,
) -> DataFrame:
    """Rank the most isolated points by the minimum radius at which they become inliers."""
    return isolation.find_most_isolated(
        load_points(spark, data_dir), max_neighbors, limit
    )


def local_outlier_factors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Compute each point's local outlier factor (LOF), for data whose density varies too much for one radius."""
    scored = local_density.local_outlier_factors(load_points(spark, data_dir), k)
    return scored.select("point_id", "k_distance", "outlier_factor")


def radius_for_outlier_share(
    spark: SparkSession,
    data_dir: str,
    max_neighbors: int = MAX_NEIGHBORS,
    percent: float = 3,
) -> DataFrame:
    """Find the smallest integer radius at which at most ``percent`` % of the points are outliers."""
    return isolation.find_radius_for_outlier_percent(
        load_points(spark, data_dir), max_neighbors, percent
    )


def outlier_nearest_inlier(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Find the nearest inlier to each outlier, with no distance limit."""
    nearest_inliers = isolation.find_nearest_inliers(
        load_points(spark, data_dir), radius, max_neighbors
    )
    return nearest_inliers.select("point_id", "n_neighbors", "inlier_id", "distance")


def peel_outliers(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Iteratively remove outliers until none remain, and return each with the round in which it was removed."""
    return peeling.peel_outliers(load_points(spark, data_dir), radius, max_neighbors)


def density_clusters(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Cluster inliers into connected components and assign adjacent outliers as border points, as in DBSCAN."""
    clustered = density.cluster_by_density(
        load_points(spark, data_dir), radius, max_neighbors
    )
    return clustered.select("point_id", "kind", "cluster_id")


def outlier_groups(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Group neighboring outliers so that each incident is reviewed only once."""
    return density.find_outlier_groups(
        exact_outliers(spark, data_dir, radius, max_neighbors), radius
    )


def exact_outlier_sweep(
    spark: SparkSession,
    data_dir: str,
    radii: Sequence[float] = (2, 5, 10, 20, 40),
    thresholds: Sequence[int] = (1, 5, 25),
) -> DataFrame:
    """Compute the exact outlier count and its grid bounds for each combination of radius and threshold."""
    return tuning.outlier_sweep(load_points(spark, data_dir), radii, thresholds)


def tune_outlier_params(
    spark: SparkSession,
    data_dir: str,
    radii: Sequence[float] = (5, 10, 20, 40),
    thresholds: Sequence[int] = (1, 5, 10, 25),
) -> DataFrame:
    """Score each radius and threshold against manual review labels, and flag the pair with the best F1 score."""
    labels = read_table(spark, data_dir, "point_reviews")
    return tuning.score_against_labels(
        load_points(spark, data_dir), labels, radii, thresholds
    )

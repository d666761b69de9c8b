"""Jobs that select cluster centers for the stored points or evaluate existing center sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.geometry import XY_AXES, has_valid_coordinates
from outskirts.operators import cover, kcenter, robust_kcenter, silhouettes, tuning
from outskirts.operators.assignment import (
    assign_to_centers,
    compute_covering_radii,
    compute_covering_radius,
)
from outskirts.operators.novelty import NoveltyModel
from outskirts.operators.outliers import exact_outliers
from outskirts.operators.traversal import traverse
from outskirts.plans.defaults import MAX_NEIGHBORS, N_CENTERS, N_GROUPS, RADIUS
from outskirts.sources.tables import load_centers, load_points, read_table
from outskirts.workspace import materialize, new_scratch_path

# Averaging identical coordinates can introduce floating-point error, so radii below this are reported as 0.
NEGLIGIBLE_RADIUS = 1e-6


def assign_groups(
    spark: SparkSession, data_dir: str, n_groups: int = N_GROUPS
) -> DataFrame:
    """Deterministically assign points to groups of roughly equal size."""
    return kcenter.with_random_groups(load_points(spark, data_dir), n_groups)


def farthest_first(
    spark: SparkSession, data_dir: str, k: int = N_CENTERS, start_id: int | None = None
) -> DataFrame:
    """Select centers by farthest-first traversal of all points and report the covering radius after each."""
    centers = traverse(load_points(spark, data_dir), k, start_id=start_id)
    return centers.select("center_rank", "point_id", *XY_AXES, "radius")


def kcenter_coreset(
    spark: SparkSession, data_dir: str, k: int = N_CENTERS, n_groups: int = N_GROUPS
) -> DataFrame:
    """Build a coreset of ``k`` weighted points per group."""
    return kcenter.build_coreset(
        kcenter.with_id_groups(load_points(spark, data_dir), n_groups), k
    )


def kcenter_centers(
    spark: SparkSession, data_dir: str, k: int = N_CENTERS, n_groups: int = N_GROUPS
) -> DataFrame:
    """Select centers deterministically in two stages: per group, then from the combined candidates."""
    return kcenter.select_two_stage_centers(load_points(spark, data_dir), k, n_groups)


def nearest_center(
    spark: SparkSession, data_dir: str, set_name: str = "fine"
) -> DataFrame:
    """Assign every point to the nearest center of a given set."""
    assigned = assign_to_centers(
        load_points(spark, data_dir), load_centers(spark, data_dir, set_name)
    )
    return assigned.select("point_id", "center_id", "distance")


def kcenter_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the center count, covering radius and farthest point for each center set."""
    centers = read_table(spark, data_dir, "center_sets").filter(has_valid_coordinates())
    counts = centers.groupBy("set_name").agg(F.count("*").alias("n_centers"))
    return counts.join(
        compute_covering_radii(load_points(spark, data_dir), centers, "set_name"),
        "set_name",
        "left",
    )


def extend_centers(
    spark: SparkSession, data_dir: str, set_name: str = "medium", k: int = 16
) -> DataFrame:
    """Extend a center set by farthest-first traversal and return the added centers."""
    added = kcenter.select_additional_centers(
        load_points(spark, data_dir), load_centers(spark, data_dir, set_name), k
    )
    return added.select("center_rank", "point_id", *XY_AXES, "gap")


def kcenter_without_outliers(
    spark: SparkSession,
    data_dir: str,
    k: int = N_CENTERS,
    n_groups: int = N_GROUPS,
    radius: float = RADIUS,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Cluster after removing distance-based outliers so that they are not selected as centers."""
    points = load_points(spark, data_dir)
    inliers = materialize(
        points.join(
            exact_outliers(points, radius, max_neighbors), "point_id", "left_anti"
        )
    )
    return kcenter.describe_clusters(
        inliers, kcenter.select_two_stage_centers(inliers, k, n_groups)
    ).drop(*XY_AXES)


def kcenter_with_outliers(
    spark: SparkSession, data_dir: str, k: int = N_CENTERS, z: int = 100
) -> DataFrame:
    """Jointly select ``k`` centers and ``z`` outliers to reduce the covering radius of the remaining points."""
    points = load_points(spark, data_dir)
    centers = robust_kcenter.select_centers_with_outliers(points, k, z)
    return robust_kcenter.split_centers_and_outliers(points, centers, z)


def radius_cover(spark: SparkSession, data_dir: str, radius: float = 50.0) -> DataFrame:
    """Select centers more than ``radius`` apart that cover all points, and assign each point to a center."""
    return cover.compute_radius_cover(load_points(spark, data_dir), radius).select(
        "point_id", "center_id", "distance"
    )


def auto_radius_exact_outliers(
    spark: SparkSession,
    data_dir: str,
    k: int = N_CENTERS,
    n_groups: int = N_GROUPS,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Find the exact outliers using the k-center covering radius."""
    points = load_points(spark, data_dir)
    radius = (
        compute_covering_radius(
            points, kcenter.select_two_stage_centers(points, k, n_groups)
        )
        or 0.0
    )
    outliers = exact_outliers(points, radius, max_neighbors, expect_few=True)
    return outliers.select("point_id", "n_neighbors", F.lit(radius).alias("radius"))


def auto_radius_sweep(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = (8, 16, 32, 64),
    n_groups: int = N_GROUPS,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Compute the covering radius and its grid-based outlier bounds for each center count in ``ks``."""
    return tuning.center_count_sweep(
        load_points(spark, data_dir), ks, n_groups, max_neighbors
    )


def cluster_profile(
    spark: SparkSession,
    data_dir: str,
    set_name: str = "medium",
    radius: float = RADIUS,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Return the point count, outlier count and distance statistics for each center in a set."""
    points = load_points(spark, data_dir)
    centers = load_centers(spark, data_dir, set_name)
    outliers = assign_to_centers(exact_outliers(points, radius, max_neighbors), centers)
    return (
        centers.join(
            kcenter.compute_distance_stats(assign_to_centers(points, centers)),
            "center_id",
            "left",
        )
        .join(
            outliers.groupBy("center_id").agg(F.count("*").alias("n_outliers")),
            "center_id",
            "left",
        )
        .fillna({"n_points": 0, "n_outliers": 0})
        .select(
            "center_id",
            "n_points",
            "n_outliers",
            "mean_distance",
            "median_distance",
            "radius",
        )
    )


def cluster_silhouettes(
    spark: SparkSession, data_dir: str, k: int = N_CENTERS, n_groups: int = N_GROUPS
) -> DataFrame:
    """Compute silhouette scores per k-center cluster to measure separation, which the radius does not capture."""
    points = load_points(spark, data_dir)
    centers = kcenter.select_two_stage_centers(points, k, n_groups)
    scores = silhouettes.compute_cluster_silhouettes(
        assign_to_centers(points, centers, "center_rank"), "center_rank"
    )
    return centers.drop(*XY_AXES).join(scores, "center_rank")


def kcenter_novelty_model(
    spark: SparkSession,
    data_dir: str,
    k: int = 64,
    n_groups: int = N_GROUPS,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save a novelty model on the stored points, then flag feed points outside their cluster's radius."""
    path = output_dir or new_scratch_path(spark, "model")
    NoveltyModel.fit(load_points(spark, data_dir), k, n_groups).save(path)
    feed = (
        read_table(spark, data_dir, "point_feed")
        .filter(has_valid_coordinates())
        .select("feed_id", *XY_AXES)
        .distinct()
    )
    return (
        NoveltyModel.load(spark, path)
        .score(feed)
        .select("feed_id", "center_rank", "distance", "radius", "is_novel")
    )


def kmeans_from_kcenter(
    spark: SparkSession,
    data_dir: str,
    k: int = N_CENTERS,
    n_groups: int = N_GROUPS,
    n_iterations: int = 10,
) -> DataFrame:
    """Run k-means to refine k-center centers, which are extreme points, into representative centroids."""
    points = load_points(spark, data_dir)
    centroids = kcenter.refine_with_kmeans(
        points, kcenter.select_two_stage_centers(points, k, n_groups), n_iterations
    )
    radius = F.when(F.col("radius") < NEGLIGIBLE_RADIUS, 0.0).otherwise(F.col("radius"))
    return kcenter.describe_clusters(points, centroids).withColumn("radius", radius)

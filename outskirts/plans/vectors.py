"""Jobs on points with more than two dimensions."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.operators import embeddings, kcenter, vectors
from outskirts.plans.defaults import (
    EMBEDDING_DIMS,
    MAX_NEIGHBORS,
    N_CENTERS,
    N_GROUPS,
    VECTOR_DIMS,
)
from outskirts.sources.published import publish
from outskirts.sources.tables import is_vector, read_table, unpack_vectors, vector_axes
from outskirts.workspace import materialize, new_scratch_path


def _load_vectors(spark: SparkSession, data_dir: str, n_dims: int) -> DataFrame:
    """Load valid vectors with one column per axis, materialized so they are validated and unpacked only once."""
    return materialize(
        unpack_vectors(read_table(spark, data_dir, "vector_points"), n_dims)
    )


def vector_radius_pairs(
    spark: SparkSession, data_dir: str, radius: float = 1.5, n_dims: int = VECTOR_DIMS
) -> DataFrame:
    """Return the unique pairs of vectors within ``radius`` of each other."""
    return vectors.find_vector_pairs(
        _load_vectors(spark, data_dir, n_dims), radius, vector_axes(n_dims)
    )


def vector_position_pairs(
    spark: SparkSession, data_dir: str, radius: float = 1.5, n_dims: int = VECTOR_DIMS
) -> DataFrame:
    """Return the pairs of positions within ``radius``, grouping duplicate vectors to limit the output size."""
    return vectors.find_position_pairs(
        _load_vectors(spark, data_dir, n_dims), radius, vector_axes(n_dims)
    )


def vector_neighbor_counts(
    spark: SparkSession, data_dir: str, radius: float = 4.0, n_dims: int = VECTOR_DIMS
) -> DataFrame:
    """Compute each vector's exact neighbor count, as a density score and to help choose the outlier threshold."""
    return vectors.count_vector_neighbors(
        _load_vectors(spark, data_dir, n_dims), radius, vector_axes(n_dims)
    )


def vector_outliers(
    spark: SparkSession,
    data_dir: str,
    radius: float = 4.0,
    max_neighbors: int = MAX_NEIGHBORS,
    n_dims: int = VECTOR_DIMS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the exact outliers by distance over all axes, and quarantine rows with invalid vectors."""
    invalid_rows = read_table(spark, data_dir, "vector_points").filter(
        ~is_vector(n_dims)
    )
    publish(
        invalid_rows, f"{output_dir or new_scratch_path(spark, 'vectors')}/quarantine"
    )
    return vectors.find_vector_outliers(
        _load_vectors(spark, data_dir, n_dims),
        radius,
        max_neighbors,
        vector_axes(n_dims),
    )


def outlier_axis_causes(
    spark: SparkSession,
    data_dir: str,
    radius: float = 4.0,
    max_neighbors: int = MAX_NEIGHBORS,
    n_dims: int = VECTOR_DIMS,
) -> DataFrame:
    """Report whether a single coordinate explains each outlier and, if so, that coordinate's typical value."""
    return vectors.explain_outliers_by_axis(
        _load_vectors(spark, data_dir, n_dims),
        radius,
        max_neighbors,
        vector_axes(n_dims),
    )


def vector_kcenter(
    spark: SparkSession,
    data_dir: str,
    k: int = N_CENTERS,
    n_groups: int = N_GROUPS,
    n_dims: int = VECTOR_DIMS,
) -> DataFrame:
    """Run k-center clustering on the vectors and return each cluster's size and radius."""
    points = _load_vectors(spark, data_dir, n_dims)
    axes = vector_axes(n_dims)
    centers = kcenter.select_two_stage_centers(points, k, n_groups, "vector_id", axes)
    return kcenter.describe_clusters(points, centers, axes).drop(*axes)


def embedding_isolation_scores(
    spark: SparkSession, data_dir: str, k: int = 3, n_dims: int = EMBEDDING_DIMS
) -> DataFrame:
    """Score each embedding by the distance to its approximate k-th nearest neighbor."""
    raw_embeddings = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", "CAST(embedding AS array<double>) AS coords"
    )
    valid_embeddings = raw_embeddings.filter(
        f"size(coords) = {n_dims} AND forall(coords, value -> abs(value) < double('inf'))"
    )
    return embeddings.compute_isolation_scores(valid_embeddings, k)

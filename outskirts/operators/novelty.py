"""Novelty detection: a persisted model that flags new points outside the clusters of the training data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.geometry import XY_AXES
from outskirts.operators.assignment import assign_to_centers
from outskirts.operators.kcenter import describe_clusters, select_two_stage_centers
from outskirts.operators.skew import lookup_join
from outskirts.sources.published import publish, read_published


@dataclass(frozen=True)
class NoveltyModel:
    """A k-center model with one row per cluster: ``center_rank``, the center coordinates and ``radius``."""

    clusters: DataFrame
    axes: Sequence[str] = XY_AXES

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        k: int,
        n_groups: int,
        id_col: str = "point_id",
        axes: Sequence[str] = XY_AXES,
    ) -> "NoveltyModel":
        """Fit ``k`` centers and record the distance from each to its farthest member."""
        clusters = describe_clusters(
            points, select_two_stage_centers(points, k, n_groups, id_col, axes), axes
        )
        return cls(clusters.select("center_rank", *axes, "radius"), axes)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, axes: Sequence[str] = XY_AXES
    ) -> "NoveltyModel":
        """Load the latest model saved at ``path``."""
        return cls(read_published(spark, path), axes)

    def save(self, path: str) -> None:
        """Publish this model as the current version at ``path``."""
        publish(self.clusters, path)

    def score(self, points: DataFrame) -> DataFrame:
        """Add the nearest ``center_rank``, the ``distance`` to it, its ``radius`` and ``is_novel``."""
        assigned = assign_to_centers(points, self.clusters, "center_rank", self.axes)
        scored = lookup_join(
            assigned, self.clusters.select("center_rank", "radius"), ["center_rank"]
        )
        return scored.withColumn("is_novel", F.expr("distance > radius"))

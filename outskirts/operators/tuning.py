"""Parameter tuning for outlier detection, evaluating many radii and thresholds together.

Neighbors are counted once per radius, up to the largest threshold, and the counts are reused for the others.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outskirts.functions.geometry import XY_AXES
from outskirts.functions.literals import explode_values
from outskirts.operators import grid
from outskirts.operators.assignment import compute_covering_radii
from outskirts.operators.kcenter import select_two_stage_centers_per_k
from outskirts.operators.outliers import (
    exact_outliers,
    find_outlier_candidates,
    with_neighbor_counts,
)
from outskirts.workspace import materialize_with_metrics


def _build_param_grid(
    points: DataFrame, radii: Sequence[float], thresholds: Sequence[int]
) -> DataFrame:
    """Build one row per ``radius`` and ``max_neighbors``, so combinations with no outliers are still reported."""
    radii_df = points.sparkSession.range(1, numPartitions=1).select(
        explode_values(radii).alias("radius")
    )
    return radii_df.withColumn("max_neighbors", explode_values(thresholds))


def _filter_by_thresholds(
    neighbor_counts: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    return neighbor_counts.withColumn(
        "max_neighbors", explode_values(thresholds)
    ).filter("n_neighbors <= max_neighbors")


def outlier_sweep(
    points: DataFrame, radii: Sequence[float], thresholds: Sequence[int]
) -> DataFrame:
    """Return ``radius, max_neighbors, n_outliers, n_sure, n_uncertain`` for every parameter combination."""
    param_cols = ["radius", "max_neighbors"]
    replicated = points.select(*XY_AXES, explode_values(radii).alias("radius"))
    outliers = exact_outliers(replicated, F.col("radius"), max(thresholds), ["radius"])
    exact_counts = (
        _filter_by_thresholds(outliers, thresholds)
        .groupBy(*param_cols)
        .agg(F.count("*").alias("n_outliers"))
    )
    cells = grid.compute_neighborhood_counts(
        replicated, F.col("radius"), ["radius"]
    ).withColumn("max_neighbors", explode_values(thresholds))
    bounds = grid.compute_outlier_bounds(
        cells, F.col("max_neighbors"), param_cols
    ).drop("n_points")
    return (
        _build_param_grid(points, radii, thresholds)
        .join(exact_counts, param_cols, "left")
        .join(bounds, param_cols, "left")
        .fillna(0)
    )


def score_against_labels(
    points: DataFrame,
    labels: DataFrame,
    radii: Sequence[float],
    thresholds: Sequence[int],
) -> DataFrame:
    """Return ``radius, max_neighbors, tp, fp, fn, f1, is_best``, scoring each combination against ``is_anomaly``.

    Each non-null label whose ``point_id`` is in ``points`` counts as one example. Neighbors are counted
    only for labeled outlier candidates, but against all points. Ties for the best F1 go to the
    lowest radius, then the lowest threshold.
    """
    label_counts = (
        labels.filter("is_anomaly IS NOT NULL")
        .groupBy("point_id")
        .agg(
            F.count_if("is_anomaly").alias("n_yes"),
            F.expr("count_if(NOT is_anomaly) AS n_no"),
        )
    )
    examples, metrics = materialize_with_metrics(
        points.select("point_id").join(label_counts, "point_id"),
        n_anomalies=F.expr("coalesce(sum(n_yes), 0)"),
    )
    replicated = points.select(
        "point_id", *XY_AXES, explode_values(radii).alias("radius")
    )
    probes = find_outlier_candidates(
        replicated, F.col("radius"), max(thresholds), ["radius"]
    ).join(examples, "point_id")
    positive_counts = (
        _filter_by_thresholds(
            with_neighbor_counts(probes, replicated, F.col("radius"), ["radius"]),
            thresholds,
        )
        .groupBy("radius", "max_neighbors")
        .agg(F.sum("n_yes").alias("tp"), F.sum("n_no").alias("fp"))
    )
    return (
        _build_param_grid(points, radii, thresholds)
        .join(positive_counts, ["radius", "max_neighbors"], "left")
        .fillna(0)
        .withColumn("fn", metrics["n_anomalies"] - F.col("tp"))
        .withColumn("f1", F.expr("if(tp = 0, 0d, 2 * tp / (2 * tp + fp + fn))"))
        .withColumn(
            "is_best",
            F.row_number().over(Window.orderBy(F.desc("f1"), "radius", "max_neighbors"))
            == 1,
        )
    )


def center_count_sweep(
    points: DataFrame, k_values: Sequence[int], n_groups: int, max_neighbors: int
) -> DataFrame:
    """Return ``k, radius, n_sure, n_uncertain``: the k-center radius and its grid outlier bounds for each k.

    ``radius`` is null for empty input, and the bounds are null unless it is positive.
    """
    centers = select_two_stage_centers_per_k(points, k_values, n_groups)
    radii = {
        row.k: row.radius
        for row in compute_covering_radii(points, centers, "k").collect()
    }
    k_radius_pairs = F.array(
        *(
            F.struct(
                F.lit(k).alias("k"), F.lit(radii.get(k)).cast("double").alias("radius")
            )
            for k in k_values
        )
    )
    replicated = points.select(*XY_AXES, F.inline(k_radius_pairs)).filter("radius > 0")
    bounds = grid.compute_outlier_bounds(
        grid.compute_neighborhood_counts(replicated, F.col("radius"), ["k"]),
        max_neighbors,
        ["k"],
    )
    param_grid = points.sparkSession.range(1, numPartitions=1).select(
        F.inline(k_radius_pairs)
    )
    return param_grid.join(bounds.drop("n_points"), "k", "left")

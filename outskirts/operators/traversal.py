"""Exact farthest-first traversal (Gonzalez, 1985) of point sets of any size and dimension.

A traversal repeatedly selects the point farthest from its nearest center as the next center, until it has
``k`` centers or that distance is 0. Ties go to the lowest id, so it starts at the lowest id.

Each center is an input row with these added columns:

* ``center_rank``: its 1-based position in the selection order;
* ``gap``: its distance to the nearest earlier center;
* ``radius``: the covering radius of the centers up to and including it;
* ``weight``: the number of points for which it is the nearest center; ties go to the earlier center.

If the input has a ``gap`` column, it gives each point's distance to pre-existing centers.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.functions.arrays import to_coordinate_array
from outskirts.functions.geometry import XY_AXES
from outskirts.operators.packing import pack_rows, unpack
from outskirts.operators.skew import find_oversized_keys, spread
from outskirts.params import parse_positive_int
from outskirts.workspace import materialize

# A group with more rows or more coordinate values than this is never processed in a single task.
MAX_TASK_ROWS = 200_000
MAX_TASK_VALUES = 4_000_000

# Larger groups are scanned in chunks against a broadcast candidate set of at most this many values, or
# of just the k centers if those alone exceed the limit.
MAX_SHARED_VALUES = 4_000_000

# Candidates retained per rank. Runners-up often become later centers, which saves scans.
RIVALS_PER_RANK = 16

_GROUP = "_group"


class TraversalResult(NamedTuple):
    """Center row indexes, the farthest distance before each center and after the last, and each row's center."""

    picks: list[int]
    distances: list[float]
    owners: np.ndarray


def traverse_array(
    coords: np.ndarray, k: int, initial_distances: np.ndarray | None = None
) -> TraversalResult:
    """Run a farthest-first traversal in memory; ties go to the lowest index."""
    min_distances = (
        np.full(coords.shape[1], np.inf)
        if initial_distances is None
        else initial_distances.astype(np.float64)
    )
    assignments = np.full(coords.shape[1], -1)
    centers, distances = [], []
    # Reusing these buffers is several times faster than letting NumPy allocate on every iteration.
    center_distances = np.empty_like(min_distances)
    buffer = np.empty_like(min_distances)
    while True:
        farthest = int(min_distances.argmax())
        distances.append(float(min_distances[farthest]))
        if len(centers) == k or distances[-1] == 0:
            return TraversalResult(centers, distances, assignments)
        center_distances.fill(0)
        for axis in coords:
            center_distances += np.square(
                np.subtract(axis, axis[farthest], out=buffer), out=buffer
            )
        np.sqrt(center_distances, out=center_distances)
        closer = np.flatnonzero(center_distances < min_distances)
        assignments[closer], min_distances[closer] = (
            len(centers),
            center_distances[closer],
        )
        centers.append(farthest)


def _traverse_pandas_group(
    pdf: pd.DataFrame, k: int, id_col: str, axes: Sequence[str]
) -> pd.DataFrame:
    """Select the centers of one group. A row with a ``weight`` counts as that many points."""
    pdf = pdf.sort_values(id_col)
    centers, distances, assignments = traverse_array(
        to_coordinate_array(pdf, axes),
        k,
        pdf["gap"].to_numpy() if "gap" in pdf else None,
    )
    weights = np.bincount(
        assignments + 1, pdf.get("weight"), minlength=len(centers) + 1
    )[1:]
    return pdf.iloc[centers].assign(
        center_rank=np.arange(1, len(centers) + 1),
        _gap=distances[:-1],
        radius=distances[1:],
        weight=weights.astype(np.int64),
    )


def _centers_schema(points: DataFrame) -> str:
    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in points.dtypes)
    return f"{input_schema}, center_rank int, _gap double, radius double, weight bigint"


def _select_traversal_inputs(
    points: DataFrame, group_col: str | None, id_col: str, axes: Sequence[str]
) -> DataFrame:
    gap_cols = ["gap"] if "gap" in points.columns else []
    return points.select(
        (F.col(group_col) if group_col else F.lit(0)).alias(_GROUP),
        id_col,
        *axes,
        *gap_cols,
    )


def _restore_group_column(centers: DataFrame, group_col: str | None) -> DataFrame:
    centers = centers.drop("gap").withColumnRenamed("_gap", "gap")
    return (
        centers.withColumnRenamed(_GROUP, group_col)
        if group_col
        else centers.drop(_GROUP)
    )


def _traverse_small_groups(
    points: DataFrame, k: int, id_col: str, axes: Sequence[str]
) -> DataFrame:
    """Traverse all groups with one shuffle. Each group must fit in a single task."""
    groups = spread(points, _GROUP).groupBy(_GROUP)
    return groups.applyInPandas(
        lambda pdf: _traverse_pandas_group(pdf, k, id_col, axes),
        _centers_schema(points),
    )


def _candidates_per_rank(k: int, axes: Sequence[str]) -> int:
    return max(1, min(RIVALS_PER_RANK, MAX_SHARED_VALUES // (k * len(axes))))


def _traverse_large_groups(
    packed: DataFrame, points: DataFrame, k: int, id_col: str, axes: Sequence[str]
) -> DataFrame:
    """Traverse large groups by scanning the ``packed`` form of ``points`` until convergence, without shuffling it.

    In each scan, every chunk is traversed together with the broadcast candidates, and the farthest results
    per rank become the next candidates. If those include the first r true centers, the chunk holding the
    next one selects it and it wins its rank, so the traversal is exact once no chunk adds a candidate.
    Centers in distant regions converge in parallel: 32 centers take about 6 scans rather than 32.
    """
    spark = points.sparkSession
    columns = points.columns

    def scan_chunks(chunks: DataFrame, candidates: pd.DataFrame) -> pa.Table:
        broadcast = spark.sparkContext.broadcast(
            dict(list(candidates[columns].assign(weight=0).groupby(_GROUP)))
        )

        def select_local_centers(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            for chunk in unpack(batches):
                group_candidates = broadcast.value.get(chunk[_GROUP].iloc[0])
                yield _traverse_pandas_group(
                    pd.concat([chunk.assign(weight=1), group_candidates]),
                    k,
                    id_col,
                    axes,
                )

        farthest = F.min_by(
            F.struct(*columns, "_gap"), F.struct(-F.col("_gap"), id_col)
        )
        top_candidates = (
            chunks.select(_GROUP, "chunk")
            .mapInPandas(select_local_centers, _centers_schema(points))
            .groupBy(
                _GROUP,
                "center_rank",
                F.pmod(F.xxhash64(id_col), F.lit(_candidates_per_rank(k, axes))),
            )
            .agg(
                farthest.alias("best"),
                F.max("radius").alias("radius"),
                F.sum("weight").alias("weight"),
            )
            .select("best.*", "center_rank", "radius", "weight")
        )
        try:
            return top_candidates.toArrow()
        finally:
            broadcast.destroy()

    chunks, candidates, candidate_keys, converged = (
        packed,
        pd.DataFrame(columns=columns),
        set(),
        [],
    )
    while True:
        top_candidates = scan_chunks(chunks, candidates)
        candidates = top_candidates.to_pandas()
        previous_keys, candidate_keys = candidate_keys, set(
            zip(candidates[_GROUP], candidates[id_col], strict=True)
        )
        active_groups = list({group for group, _ in candidate_keys - previous_keys})
        converged.append(
            top_candidates.filter(~candidates[_GROUP].isin(active_groups).to_numpy())
        )
        if not active_groups:
            return spark.createDataFrame(pa.concat_tables(converged).combine_chunks())
        chunks = packed.where(F.col(_GROUP).isin(active_groups))


def traverse(
    points: DataFrame,
    k: int,
    id_col: str = "point_id",
    axes: Sequence[str] = XY_AXES,
    start_id: int | None = None,
) -> DataFrame:
    """Select up to ``k`` centers from all points, starting at ``start_id`` if that point exists."""
    k = parse_positive_int("k", k)
    if start_id is not None:
        points = points.withColumn(
            "gap",
            F.when(F.col(id_col) == start_id, math.inf).otherwise(sys.float_info.max),
        )
    inputs = _select_traversal_inputs(points, None, id_col, axes)
    return _restore_group_column(
        _traverse_large_groups(
            materialize(pack_rows(inputs, by=_GROUP)), inputs, k, id_col, axes
        ),
        None,
    )


def traverse_groups(
    points: DataFrame,
    k: int,
    group_col: str | None,
    id_col: str = "point_id",
    axes: Sequence[str] = XY_AXES,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Select up to ``k`` centers per value of the non-null ``group_col``, or from all points if it is None.

    Group sizes are counted first, unless ``max_group_rows`` guarantees that they are small. Small groups are
    each traversed in one task and large groups in shared scans; both strategies give the same centers.
    """
    k = parse_positive_int("k", k)
    inputs = _select_traversal_inputs(points, group_col, id_col, axes)
    task_row_limit = min(MAX_TASK_ROWS, MAX_TASK_VALUES // len(axes))
    is_known_small = max_group_rows is not None and max_group_rows <= task_row_limit
    if (
        is_known_small
        or (oversized := find_oversized_keys(inputs, [_GROUP], task_row_limit)).is_empty
    ):
        return _restore_group_column(
            _traverse_small_groups(inputs, k, id_col, axes), group_col
        )

    # Process large groups in enough batches to keep the broadcast within its size limit.
    n_batches = math.ceil(
        oversized.rows.count()
        * min(1, k * _candidates_per_rank(k, axes) * len(axes) / MAX_SHARED_VALUES)
    )
    packed = pack_rows(oversized.join(inputs, [_GROUP], "left_semi"), by=_GROUP)
    packed = materialize(
        packed.withColumn("wave", F.pmod(F.xxhash64(_GROUP), F.lit(n_batches))),
        partition_by=["wave"],
    )
    results = [
        _traverse_large_groups(packed.where(f"wave = {batch}"), inputs, k, id_col, axes)
        for batch in range(n_batches)
    ]
    results.append(
        _traverse_small_groups(
            oversized.join(inputs, [_GROUP], "left_anti"), k, id_col, axes
        )
    )
    return _restore_group_column(reduce(DataFrame.unionByName, results), group_col)

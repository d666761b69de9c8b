"""Connected components computed by merging overlapping local components.

Callers compute local components, for example per tile. Local components that share a node must be
merged, so only their overlaps are kept as edges. This much smaller graph is contracted until it fits
in a single task.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outskirts.functions.randomness import random_bits
from outskirts.operators.skew import salted_join
from outskirts.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Maximum number of edges to process in a single task.
MAX_TASK_EDGES = 1_000_000

_LABELS = "node bigint, component bigint"


def union_edges(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge edges between node indexes into the union-find ``roots`` and return each node's lowest connected node."""
    endpoints = np.stack([a, b])
    while (
        endpoints := roots[endpoints[:, roots[endpoints[0]] != roots[endpoints[1]]]]
    ).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def merge_local_components(memberships: DataFrame, node: Sequence[str]) -> DataFrame:
    """Return the ``node`` columns and ``component``, the lowest ``piece`` id reachable through shared nodes.

    ``memberships`` has a row for each node and local component (bigint ``piece``) it belongs to.
    Each node is expected to have only a few rows.
    """
    min_piece_id = F.min("piece").over(Window.partitionBy(*node))
    memberships, metrics = materialize_with_metrics(
        memberships.withColumn("lowest", min_piece_id),
        n_links=F.expr("count_if(piece != lowest)"),
    )
    edges = memberships.where("piece != lowest").selectExpr("piece AS a", "lowest AS b")
    n_edges = metrics["n_links"]
    if n_edges > MAX_TASK_EDGES:
        # Deduplicate edges: large local components share many nodes, which all produce the same edge.
        edges, n_edges = materialize_with_count(edges.distinct())
    unique_nodes = memberships.where("piece = lowest").select(*node, "piece").distinct()
    return _relabel(unique_nodes, _label_by_contraction(edges, n_edges))


def _label_edges(edges: pd.DataFrame) -> pd.DataFrame:
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    return pd.DataFrame(
        {
            "node": nodes,
            "component": nodes[
                union_edges(np.arange(len(nodes)), *endpoints.reshape(2, -1))
            ],
        }
    )


def _label_by_contraction(
    edges: DataFrame, n_edges: int, iteration: int = 0
) -> DataFrame:
    """Label the components of an arbitrary graph by randomized contraction (Boegeholz, Brand and Todor, 2020).

    Each iteration draws a new random order and merges nodes that select the same representative. This removes
    a constant fraction of the nodes, so even a long chain needs only a logarithmic number of iterations.
    """
    if n_edges <= MAX_TASK_EDGES:
        return edges.groupBy().applyInPandas(_label_edges, _LABELS)
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    representatives = materialize(
        candidates.groupBy("node").agg(
            F.min_by("choice", random_bits("merge", "choice", iteration)).alias(
                "favorite"
            )
        )
    )
    piece_ids = representatives.groupBy("favorite").agg(F.min("node").alias("piece"))
    memberships = materialize(
        salted_join(representatives, piece_ids, ["favorite"]).drop("favorite")
    )
    for endpoint in ("a", "b"):
        contracted = salted_join(
            edges, memberships.withColumnRenamed("node", endpoint), [endpoint]
        )
        contracted = contracted.drop(endpoint).withColumnRenamed("piece", endpoint)
        edges, n_edges = materialize_with_count(contracted.where("a != b").distinct())
    return _relabel(memberships, _label_by_contraction(edges, n_edges, iteration + 1))


def _relabel(memberships: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each row's ``piece`` with its ``component``. An isolated local component keeps its own id."""
    joined = salted_join(
        memberships, labels.withColumnRenamed("node", "piece"), ["piece"], "left"
    )
    return joined.withColumn("component", F.coalesce("component", "piece")).drop(
        "piece"
    )

"""k-NN isolation scores for high-dimensional vectors, where grid partitioning is ineffective.

Vectors are sorted along several random space-filling curves and compared within fixed-size blocks,
which is sufficient for clustered data. If new curves stop improving accuracy, the search falls back to a
k-means inverted file (IVF) index and probes an increasing number of lists per vector. The search stops
when the scores pass an audit against the exact scores of a random sample, or when all lists have been
probed. Input vectors have ``vec_id`` and ``coords array<double>`` columns.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.functions.arrays import rebatch, lengths
from outskirts.functions.literals import explode_values
from outskirts.operators.sampling import uniform_sample
from outskirts.operators.skew import (
    top_n_per_group,
    get_shuffle_partitions,
    salt_both_sides,
    spread,
)
from outskirts.params import DEFAULT_SEED, parse_positive_int
from outskirts.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Random projections per Z-order curve. A curve interleaves 16 bits from each projection.
PROJECTIONS = 24
CURVES_PER_SWEEP = 4

# Batch size for computing curve positions. Limits memory use, since interleaving needs one byte per bit.
PLACED_ROWS = 1_024

# The block size doubles with each sweep, up to the maximum.
FIRST_BLOCK_ROWS = 512
MAX_BLOCK_ROWS = 4_096

# Approximate entries per distance matrix chunk (2 MB), so its size is independent of block or list size.
TABLE_PAIRS = 262_144

# Run another sweep only if the last one reduced audit misses to below this fraction of the previous count.
SWEEP_PROGRESS = 0.7

# The IVF index has about sqrt(n_vectors) lists and is trained on a sample.
MAX_LISTS = 2_048
SAMPLED_PER_LIST = 24
KMEANS_STEPS = 4

# Approximate maximum rows on each side (queries and list members) of a salted cogroup.
GROUP_ROWS = 32_768

# If under 90% of all scores are within tolerance, the chance that 97% of 256 pass is below 1 in 50,000.
AUDIT_VECTORS = 256
AUDIT_PASS_SHARE = 0.97

_FOUND = "vec_id bigint, distance double, neighbor_id bigint"


def compute_isolation_scores(
    vectors: DataFrame, k: int, tolerance: float = 0.05, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Score each vector by the exact distance to its approximate k-th nearest neighbor, excluding itself.

    Returns ``vec_id, neighbor_id, score``. Scores never underestimate the true value, and at least 90%
    are within the relative ``tolerance``. With ``k`` or fewer vectors, ``neighbor_id`` and ``score`` are null.
    """
    vectors, n_vectors = materialize_with_count(vectors.select("vec_id", "coords"))
    if n_vectors <= parse_positive_int("k", k):
        return vectors.selectExpr(
            "vec_id", "bigint(NULL) AS neighbor_id", "double(NULL) AS score"
        )
    search = _AuditedKnnSearch(vectors, n_vectors, k, tolerance, seed)
    for sweep in count():
        prev_n_missed = search.n_missed
        curve_positions = _with_curve_positions(
            vectors, _to_matrix(search.audit), np.random.default_rng([seed, sweep])
        )
        block_rows = max(min(FIRST_BLOCK_ROWS << sweep, MAX_BLOCK_ROWS), 4 * k)
        if search.add(_find_block_neighbors(curve_positions, n_vectors, block_rows, k)):
            return search.scores()
        if search.n_missed >= SWEEP_PROGRESS * prev_n_missed:
            break

    index = _IvfIndex(vectors, n_vectors, k, seed)
    queries = materialize(
        vectors.join(search.scores().where("score = 0"), "vec_id", "left_anti")
    )
    n_probed = 0
    while n_probed < index.n_lists:
        ranks = slice(n_probed, n_probed := math.ceil(1.5 * n_probed + 2))
        if search.add(index.neighbors(queries, ranks)):
            break
    return search.scores()


class _AuditedKnnSearch:
    """Tracks the ``k`` nearest neighbors found so far and the number of audit vectors outside tolerance."""

    def __init__(
        self, vectors: DataFrame, n_vectors: int, k: int, tolerance: float, seed: int
    ):
        self.audit = (
            uniform_sample(vectors, AUDIT_VECTORS, n_vectors, key="vec_id", seed=seed)
            .toArrow()
            .to_pandas()
        )
        self._allowed = {
            vec_id: score * (1 + tolerance)
            for vec_id, score in _compute_exact_scores(vectors, self.audit, k).items()
        }
        self._n_vectors = n_vectors
        self._k = k
        self._best = None
        self._kth = F.get("nearest", k - 1)
        self.n_missed = len(self._allowed)

    def add(self, candidates: DataFrame) -> bool:
        """Merge ``vec_id, distance, neighbor_id`` rows; return True if all vectors are scored and the audit passes."""
        if self._best is not None:
            candidates = candidates.unionByName(
                self._best.select("vec_id", F.inline("nearest"))
            )
        nearest = F.slice(
            F.sort_array(F.collect_set(F.struct("distance", "neighbor_id"))), 1, self._k
        )
        is_audited = F.expr(f"vec_id IN ({', '.join(map(str, self._allowed))})")
        self._best, metrics = materialize_with_metrics(
            candidates.groupBy("vec_id").agg(nearest.alias("nearest")),
            n_scored=F.count(self._kth),
            audited=F.collect_list(
                F.when(
                    is_audited,
                    F.struct("vec_id", F.nvl(self._kth.distance, F.lit(math.inf))),
                )
            ),
        )
        n_passed = sum(
            score <= self._allowed[vec_id] for vec_id, score in metrics["audited"]
        )
        self.n_missed = len(self._allowed) - n_passed
        return metrics[
            "n_scored"
        ] == self._n_vectors and n_passed >= AUDIT_PASS_SHARE * len(self._allowed)

    def scores(self) -> DataFrame:
        neighbor_id = self._kth.neighbor_id.alias("neighbor_id")
        score = self._kth.distance.alias("score")
        return self._best.select("vec_id", neighbor_id, score)


class _IvfIndex:
    """Inverted file index that groups vectors by nearest centroid, keeping at most ``k + 1`` copies of each."""

    def __init__(self, vectors: DataFrame, n_vectors: int, k: int, seed: int):
        self.n_lists = min(math.isqrt(n_vectors), MAX_LISTS)
        self._k = k
        sample_df = uniform_sample(
            vectors,
            SAMPLED_PER_LIST * self.n_lists,
            n_vectors,
            key="vec_id",
            seed=seed + 1,
        )
        sample = _to_matrix(sample_df.toArrow().to_pandas())
        self._centroids = sample[: self.n_lists].copy()
        for _ in range(KMEANS_STEPS):
            means = (
                pd.DataFrame(sample)
                .groupby(
                    _find_nearest_centroids(sample, self._centroids, slice(1)).ravel()
                )
                .mean()
            )
            self._centroids[means.index] = means
        self._members = materialize(
            self._in_lists(
                top_n_per_group(vectors, ["coords"], ["vec_id"], k + 1), slice(1)
            )
        )

    def neighbors(self, queries: DataFrame, ranks: slice) -> DataFrame:
        """Find each query's nearest neighbors, probing the lists at the given ``ranks`` by centroid distance."""
        k = self._k

        def search_list(
            query_pdf: pd.DataFrame, member_pdf: pd.DataFrame
        ) -> pd.DataFrame:
            if query_pdf.empty or member_pdf.empty:
                return pd.DataFrame()
            return _find_nearest_in_block(query_pdf, member_pdf, k)

        *sides, keys = salt_both_sides(
            materialize(self._in_lists(queries, ranks)),
            self._members,
            ["list"],
            GROUP_ROWS,
        )
        query_groups, member_groups = (
            spread(side, *keys).groupBy(*keys) for side in sides
        )
        return query_groups.cogroup(member_groups).applyInPandas(search_list, _FOUND)

    def _in_lists(self, vectors: DataFrame, ranks: slice) -> DataFrame:
        centroids = self._centroids

        @F.pandas_udf("array<int>")
        def assign_lists(coords: pd.Series) -> pd.Series:
            return pd.Series(
                list(
                    _find_nearest_centroids(
                        np.stack(coords.to_numpy()), centroids, ranks
                    )
                )
            )

        return vectors.select(
            "vec_id", "coords", F.explode(assign_lists("coords")).alias("list")
        )


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, ranks: slice
) -> np.ndarray:
    distance_chunks = _iter_ranking_distances(vectors, centroids)
    return np.concatenate(
        [
            np.argsort(chunk, axis=1)[:, ranks].astype(np.int32)
            for chunk in distance_chunks
        ]
    )


def _iter_ranking_distances(
    left: np.ndarray, right: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield squared distances from chunks of ``left`` to ``right``, minus a per-row constant that preserves order."""
    origin = np.median(right, axis=0)
    centered = right - origin
    squared_norms = (centered * centered).sum(axis=1)
    chunk_rows = max(1, TABLE_PAIRS // len(right))
    for start in range(0, len(left), chunk_rows):
        yield squared_norms - 2 * (
            left[start : start + chunk_rows] - origin
        ) @ centered.T


def _to_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return np.stack(pdf["coords"].to_numpy())


def _find_nearest_in_block(
    queries: pd.DataFrame, block: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Find each query's ``k + 1`` nearest rows in ``block`` with exact distances, then drop self-matches."""
    left = _to_matrix(queries)
    right = _to_matrix(block)
    top_n = min(k + 1, len(block))
    # Copy each slice, since a view would keep the full argpartition result in memory.
    index_chunks = [
        np.argpartition(chunk, top_n - 1, axis=1)[:, :top_n].copy()
        for chunk in _iter_ranking_distances(left, right)
    ]
    indices = np.concatenate(index_chunks)
    neighbors = pd.DataFrame(
        {
            "vec_id": queries["vec_id"].to_numpy().repeat(top_n),
            "distance": np.column_stack(
                [lengths((left - right[idx]).T) for idx in indices.T]
            ).ravel(),
            "neighbor_id": block["vec_id"].to_numpy()[indices.ravel()],
        }
    )
    return neighbors[neighbors["vec_id"] != neighbors["neighbor_id"]]


def _compute_exact_scores(
    vectors: DataFrame, audit_sample: pd.DataFrame, k: int
) -> dict[int, float]:
    """Compute exact scores for the audit sample in a single scan."""

    def scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in rebatch(batches, MAX_BLOCK_ROWS):
            yield _find_nearest_in_block(audit_sample, block, k)

    nearest = top_n_per_group(
        vectors.mapInPandas(scan_partition, _FOUND), ["vec_id"], ["distance"], k
    )
    return dict(
        nearest.where(F.col("place") == k).select("vec_id", "distance").collect()
    )


def _with_curve_positions(
    vectors: DataFrame, sample: np.ndarray, rng: np.random.Generator
) -> DataFrame:
    """Generate random Z-order curves and return one row per vector and curve, with a binary sort key ``position``.

    The leading bits encode which side of each projection's median a vector lies on. Later bits add
    precision, so vectors within tight clusters are ordered too.
    """
    directions = rng.standard_normal((sample.shape[1], CURVES_PER_SWEEP * PROJECTIONS))
    medians = np.median(sample @ directions, axis=0)
    median_abs_deviations = np.median(np.abs(sample @ directions - medians), axis=0)

    def encode_batch(coords: np.ndarray) -> np.ndarray:
        angles = np.arctan2(
            np.stack(coords) @ directions - medians, median_abs_deviations
        )
        quantized = (
            ((angles / np.pi + 0.5) * 65_535)
            .astype(">u2")
            .reshape(-1, CURVES_PER_SWEEP, PROJECTIONS, 1)
        )
        bit_planes = np.unpackbits(quantized.view(np.uint8), axis=-1).swapaxes(-1, -2)
        return np.packbits(bit_planes.reshape(len(coords), -1), axis=1)

    @F.pandas_udf("binary")
    def encode_positions(coords: pd.Series) -> pd.Series:
        batches = np.array_split(
            coords.to_numpy(), math.ceil(len(coords) / PLACED_ROWS)
        )
        return pd.Series(
            [row.tobytes() for batch in batches for row in encode_batch(batch)]
        )

    encoded = materialize(vectors.withColumn("position", encode_positions("coords")))
    n_bytes = 2 * PROJECTIONS
    curve_position = F.expr(f"substring(position, 1 + curve * {n_bytes}, {n_bytes})")
    return encoded.withColumn(
        "curve", explode_values(range(CURVES_PER_SWEEP))
    ).withColumn("position", curve_position)


def _find_block_neighbors(
    curve_positions: DataFrame, n_vectors: int, block_rows: int, k: int
) -> DataFrame:
    """Split each curve into blocks of at most ``block_rows`` and find nearest neighbors within each block."""

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in rebatch(batches, 8 * block_rows):
            for _, segment in chunk.groupby("curve"):
                for indices in np.array_split(
                    np.arange(len(segment)), -(-len(segment) // block_rows)
                ):
                    yield _find_nearest_in_block(
                        segment.iloc[indices], segment.iloc[indices], k
                    )

    sort_keys = ["curve", "position", "vec_id"]
    n_partitions = min(
        get_shuffle_partitions(curve_positions),
        1 + CURVES_PER_SWEEP * n_vectors // (4 * block_rows),
    )
    sorted_vectors = curve_positions.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return sorted_vectors.drop("position").mapInPandas(search_partition, _FOUND)

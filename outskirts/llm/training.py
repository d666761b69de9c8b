"""Shared classifier training utilities: size-bounded sampling and the Adam optimizer."""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.functions.randomness import uniform
from outskirts.llm.text import null_to_empty
from outskirts.params import parse_positive_int
from outskirts.workspace import materialize

# Sampling rates are powers of 2 ** (-1 / LEVELS_PER_HALVING), so a sample fills its budget to within a few percent.
LEVELS_PER_HALVING = 16


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def sample_training_data(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    """Return ``doc_id, label, text, weight`` for at most ``max_rows`` whole documents and ``max_bytes`` of text.

    ``labels`` has columns ``doc_id, label``; rows with a null or no matching document are ignored. Both budgets
    are split evenly across labels, so rare classes are kept in full. ``weight`` is the number of labelled documents
    that a row represents. Rows are deduplicated by ``doc_id`` and label, keeping the lexicographically greatest
    text. The ids are sampled first and broadcast, so only the sampled texts are shuffled.
    """
    ids = (
        labels.select("doc_id", "label")
        .dropna()
        .distinct()
        .join(documents.select("doc_id").distinct(), "doc_id")
    )
    ids = materialize(ids.withColumn("weight", F.lit(1.0)))
    sampled_ids = _downsample_by_label(
        ids,
        F.lit(1),
        parse_positive_int("max_rows", max_rows),
        uniform("rows", "doc_id", seed),
    )
    sample = documents.select("doc_id", null_to_empty("text").alias("text")).join(
        F.broadcast(sampled_ids), "doc_id"
    )
    sample = sample.filter(
        F.octet_length("text") <= parse_positive_int("max_bytes", max_bytes) // 4
    )
    sample = materialize(
        sample.groupBy("doc_id", "label", "weight").agg(F.max("text").alias("text"))
    )
    return _downsample_by_label(
        sample, F.octet_length("text"), max_bytes, uniform("bytes", "doc_id", seed)
    )


def _downsample_by_label(
    df: DataFrame, cost: Column, budget: int, priority: Column
) -> DataFrame:
    """Keep the rows with the highest ``priority`` for each label, up to that label's share of the budget."""
    level = F.floor(-LEVELS_PER_HALVING * F.log2(1 - priority))
    histograms = defaultdict(list)
    for label, *bucket in (
        df.groupBy("label", level).agg(F.sum(cost), F.count("*")).collect()
    ):
        histograms[label].append(bucket)
    weights = [F.lit(None).cast("double")]
    labels_by_cost = sorted(
        histograms,
        key=lambda label: (sum(bucket[1] for bucket in histograms[label]), label),
    )
    for n_processed, label in enumerate(labels_by_cost):
        levels, costs, counts = np.array(sorted(histograms[label], reverse=True)).T
        if n_selected := np.searchsorted(
            costs.cumsum(), budget // (len(labels_by_cost) - n_processed), "right"
        ):
            budget -= costs[:n_selected].sum()
            is_selected = (F.col("label") == label) & (
                level >= int(levels[n_selected - 1])
            )
            weights.append(
                F.when(
                    is_selected,
                    F.col("weight") * float(counts.sum() / counts[:n_selected].sum()),
                )
            )
    return df.withColumn("weight", F.coalesce(*weights)).filter("weight IS NOT NULL")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def iter_minibatches(
    n_rows: int, batch_size: int, n_steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield a batch of row indices for each step, reshuffling every epoch."""
    pending = np.empty(0, np.int64)
    for _ in range(n_steps):
        if len(pending) < batch_size:
            pending = np.concatenate([pending, rng.permutation(n_rows)])
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        yield batch


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015). The learning rate decays linearly to zero over ``n_steps``."""

    def __init__(self, parameters: Iterable[np.ndarray], rate: float, n_steps: int):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._n_steps = n_steps
        self._n_done = 0

    def step(self, gradients: Iterable[np.ndarray]) -> None:
        rate = self._rate * (1 - self._n_done / self._n_steps)
        self._n_done += 1
        rate *= (1 - 0.999**self._n_done) ** 0.5 / (1 - 0.9**self._n_done)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)

"""Toxicity scoring using sparse logistic regression with counterfactual logit pairing (Garg et al., 2019).

Features are words and word prefixes, which generalize to unseen inflections. Spark counts them and selects
those associated with the toxic class. A text's score is the maximum over its passages, so weak features do not
accumulate in long texts. Identity terms also correlate with toxicity, since abuse mentions its targets. To reduce
this bias, each labelled sentence containing one is paired with copies that substitute other terms, and training
penalises the logit difference within each pair. Scoring is a single pass over whole texts without a shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.llm.batches import as_lists, make_batched_udf, segment_ids, value_lengths
from outskirts.llm.characters import CharacterBlock, hash_to_bucket
from outskirts.llm.training import Adam, sigmoid, sample_training_data
from outskirts.params import DEFAULT_SEED

MIN_SCORE = 0.5

# Neutral identity terms covering gender, orientation, origin, religion and ability.
IDENTITY_TERMS = tuple("""woman women man men female male transgender nonbinary
    gay lesbian bisexual queer homosexual heterosexual straight
    black white asian african european american arab latino indian chinese mexican immigrant immigrants refugee refugees
    christian christians muslim muslims jewish jews hindu buddhist sikh atheist
    blind deaf disabled autistic elderly""".split())

MAX_SAMPLE_ROWS = 20_000
MAX_SAMPLE_BYTES = 64 * 2**20
MAX_FEATURES = 4_096

STEM_LENGTHS = range(3, 9)
PASSAGE_CHARS = 4_096

# A feature must be at least MIN_LIFT times more likely in toxic texts, and significant at p = 0.001.
MIN_LIFT = 3
MIN_CHI_SQUARED = 10.8

SWAPS_PER_SENTENCE = 4
PAIRING_PENALTY = 1.0
L1_PENALTY = 0.5
L2_PENALTY = 0.02
N_STEPS = 400
LEARNING_RATE = 0.3

_PREFILTER_BITS = 20


class _FeatureMatrix:
    """A sparse (passage, feature) matrix of log-scaled counts, built from ``_find_feature_occurrences``."""

    def __init__(self, occurrences: pa.Array):
        self._n_texts = len(occurrences)
        cells, counts = np.unique(
            segment_ids(value_lengths(occurrences)) << 32 | occurrences.flatten(),
            return_counts=True,
        )
        passages, self._rows = np.unique(cells // MAX_FEATURES, return_inverse=True)
        self._columns = cells % MAX_FEATURES
        self._values = np.log2(1 + counts)
        self._owners = passages * MAX_FEATURES >> 32

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        """Return the maximum weighted feature sum over the passages of each text."""
        return self._weigh(weights)[0]

    def gradient(self, weights: np.ndarray, grad_output: np.ndarray) -> np.ndarray:
        """Backpropagate the gradient of ``evidence`` to the weights, splitting it evenly among tied passages."""
        text_scores, passage_scores = self._weigh(weights)
        is_max = passage_scores == text_scores[self._owners]
        passage_grads = (
            is_max
            * grad_output[self._owners]
            / np.bincount(self._owners, is_max)[self._owners]
        )
        return np.bincount(
            self._columns, self._values * passage_grads[self._rows], len(weights)
        )

    def _weigh(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text_scores = np.zeros(self._n_texts)
        passage_scores = np.bincount(self._rows, self._values * weights[self._columns])
        np.maximum.at(text_scores, self._owners, passage_scores)
        return text_scores, passage_scores


class ToxicityModel(NamedTuple):
    """A fitted model: sorted feature hashes (``cues``), their ``weights``, and the intercept (``bias``)."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is toxic. Null or empty text gets the lowest score."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    _FeatureMatrix(
                        _find_feature_occurrences(texts, self.cues)
                    ).evidence(self.weights)
                    + self.bias
                )
            )

        return make_batched_udf(score_batch, "double")(text)


def generate_counterfactual_pairs(
    texts: DataFrame, terms: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``sentence, swapped`` pairs by substituting the identity terms in each ``text`` sentence that has any."""
    term_pattern = r"(?iU)\b(?:" + ("|".join(map(re.escape, terms)) or "(?!)") + r")\b"
    sentences = texts.select(
        F.explode(F.split("text", r"(?<=[.!?])\s+|\n")).alias("sentence")
    )
    term_index = F.pmod(
        F.xxhash64("sentence", "swap", F.lit(seed)), F.lit(max(len(terms), 1))
    ).cast("int")
    replacement = F.get(
        F.lit([re.sub(r"[\\$]", r"\\\g<0>", term) for term in terms] or [""]),
        term_index,
    )
    return (
        sentences.filter(F.col("sentence").rlike(term_pattern))
        .withColumn("swap", F.explode(F.sequence(F.lit(1), F.lit(SWAPS_PER_SENTENCE))))
        .select(
            "sentence",
            F.regexp_replace("sentence", F.lit(term_pattern), replacement).alias(
                "swapped"
            ),
        )
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    pairing: float = PAIRING_PENALTY,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Fit on a bounded sample (see ``sample_training_data``) of ``doc_id, label`` rows, where 1 is toxic and 0 is not.

    ``pairing`` weights the squared logit differences of at most ``max_rows`` counterfactual pairs relative to the
    documents' cross-entropy loss. If either class is missing, every text is scored with the smoothed toxic rate,
    which is 1/3 when there are no labels.
    """
    sample = sample_training_data(
        documents, labels, max_rows, max_bytes, seed
    ).withColumn("label", F.expr("double(label)"))
    features = _select_features(sample)
    featurize = make_batched_udf(
        lambda texts: _find_feature_occurrences(texts, features), "array<int>"
    )
    examples = (
        sample.select("doc_id", "label", "weight", featurize("text").alias("cues"))
        .toArrow()
        .sort_by("doc_id")
    )
    targets = examples["label"].to_numpy()
    sample_weights = examples["weight"].to_numpy()
    n_toxic = sample_weights @ targets
    weights = np.zeros(len(features))
    bias = np.log([(n_toxic + 1) / (sample_weights.sum() - n_toxic + 2)])
    if not len(features):
        return ToxicityModel(features, weights, bias.item())

    pairs = generate_counterfactual_pairs(sample, identity_terms, seed).orderBy(
        F.xxhash64("sentence", "swapped")
    )
    pairs = (
        pairs.limit(max_rows)
        .select(*(featurize(name).alias(name) for name in pairs.columns))
        .toArrow()
    )
    texts, originals, swaps = (
        _FeatureMatrix(column.combine_chunks())
        for column in (examples["cues"], *pairs.columns)
    )
    optimizer = Adam([weights, bias], LEARNING_RATE, N_STEPS)
    for _ in range(N_STEPS):
        errors = sample_weights * (sigmoid(texts.evidence(weights) + bias) - targets)
        pair_grads = (
            2 * pairing * (originals.evidence(weights) - swaps.evidence(weights))
        )
        gradient = texts.gradient(weights, errors) + L1_PENALTY + L2_PENALTY * weights
        gradient += originals.gradient(weights, pair_grads) - swaps.gradient(
            weights, pair_grads
        )
        optimizer.step([gradient, errors.sum(keepdims=True)])
        # Keep the weights non-negative so that adding clean text cannot mask toxic content.
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias.item())


def _hash_candidate_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield text indices, passage indices and hashes, first for whole words and then for each prefix length."""
    for block in CharacterBlock.in_blocks(texts, lower_case=True):
        starts, ends = block.runs(block.each(np.strings.isalnum))
        segments = segment_ids(np.diff(np.searchsorted(starts, block.offsets)))
        rows = block.owners[segments]
        passages = (
            starts + (block.origins - block.offsets[:-1])[segments]
        ) // PASSAGE_CHARS
        yield rows, passages, ~block.hashes(starts, ends)
        for length in STEM_LENGTHS:
            long_enough = np.flatnonzero(ends - starts >= length)
            rows, passages, starts, ends = (
                values[long_enough] for values in (rows, passages, starts, ends)
            )
            yield rows, passages, block.hashes(starts, starts + length)


def _group_by_text(
    n_texts: int, parts: Iterator[tuple[np.ndarray, np.ndarray]]
) -> pa.Array:
    rows, values = map(np.concatenate, zip(*parts, strict=True))
    return as_lists(
        values[np.argsort(rows, kind="stable")], np.bincount(rows, minlength=n_texts)
    )


def _find_feature_occurrences(texts: pa.Array, features: np.ndarray) -> pa.Array:
    """Return each text's feature occurrences, encoded as ``passage_index * MAX_FEATURES + feature_index``."""
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[hash_to_bucket(features, _PREFILTER_BITS)] = True

    def match_features(
        rows: np.ndarray, passages: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.flatnonzero(prefilter[hash_to_bucket(hashes, _PREFILTER_BITS)])
        feature_indices = np.searchsorted(features[:-1], hashes[candidates])
        is_match = features[feature_indices] == hashes[candidates]
        return rows[candidates[is_match]], (
            passages[candidates] * MAX_FEATURES + feature_indices
        )[is_match].astype(np.int32)

    return _group_by_text(
        len(texts), (match_features(*part) for part in _hash_candidate_features(texts))
    )


def _select_features(sample: DataFrame) -> np.ndarray:
    def extract_candidates(texts: pa.Array) -> pa.Array:
        return _group_by_text(
            len(texts),
            (
                (rows, hashes.view(np.int64))
                for rows, _, hashes in _hash_candidate_features(texts)
            ),
        )

    n_toxic, n_clean = map(
        float, sample.selectExpr("count_if(label = 1)", "count_if(label = 0)").first()
    )
    counts = (
        sample.select(
            "label",
            F.explode(
                F.array_distinct(
                    make_batched_udf(extract_candidates, "array<bigint>")("text")
                )
            ),
        )
        .groupBy("col")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    n_texts = n_toxic + n_clean
    marginal_product = (toxic + clean) * (n_texts - toxic - clean) * n_toxic * n_clean
    chi_squared = F.try_divide(
        n_texts * (toxic * n_clean - clean * n_toxic) ** 2, marginal_product
    )
    significant = counts.filter(
        (toxic * n_clean >= MIN_LIFT * clean * n_toxic)
        & (chi_squared >= MIN_CHI_SQUARED)
    )
    top_features = (
        significant.orderBy(chi_squared.desc(), "col").limit(MAX_FEATURES).select("col")
    )
    return np.sort(top_features.toArrow()["col"].to_numpy().view(np.uint64))

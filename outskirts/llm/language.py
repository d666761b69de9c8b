"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and each bit is predicted by a logistic classifier on hashed character
n-grams. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010): the distance to a codeword is the loss of
the classifiers' margins against its bits, each weighted by that classifier's reliability for the language.
Prediction runs in a single pass over the full texts with no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.llm.batches import make_batched_udf, segment_ids
from outskirts.llm.characters import (
    HASH_MULTIPLIER,
    CharacterBlock,
    hash_to_bucket,
    chunk_at_spaces,
)
from outskirts.llm.training import Adam, iter_minibatches, sigmoid, sample_training_data
from outskirts.params import DEFAULT_SEED

UNDETERMINED = "und"

# A prediction is ambiguous unless the top score exceeds the second best by at least this fraction of the total.
MIN_SCORE_MARGIN = 0.9

MAX_SAMPLE_ROWS = 4_000
MAX_SAMPLE_BYTES = 8 * 2**20

MAX_NGRAM_LENGTH = 4
HASH_BITS = 16

# Maximum training snippet length. Margins are scaled so that confidence stops growing beyond this length.
SNIPPET_CHARS = 96

N_EPOCHS = 2
MIN_STEPS = 60
BATCH_SNIPPETS = 2_048
LEARNING_RATE = 0.1

_PREDICTION_SCHEMA = "struct<lang: string, score: double, ambiguous: boolean>"
_MAX_GATHERED_WEIGHTS = 2**18


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a (language, bit) matrix of 1 and -1: an exhaustive code for up to five languages, else a Hadamard code."""
    if n_languages <= 5:
        rows = (1 << np.arange(n_languages)) >> 1
        columns = np.arange(1, 2**n_languages // 2)
    else:
        rows = np.arange(1, n_languages + 1)
        columns = np.arange(1, 2 ** n_languages.bit_length())
    codewords = 1 - 2 * (np.bitwise_count(rows[:, None] & columns) & 1).astype(np.int64)
    return codewords[:, np.abs(codewords.sum(axis=0)) < n_languages]


class _Ngrams:
    """Character n-grams of a block, with non-letter runs collapsed to one blank and texts padded at both ends."""

    def __init__(self, characters: CharacterBlock):
        is_letter = characters.each(np.strings.isalpha)
        char_indices = np.flatnonzero(is_letter | np.roll(is_letter, 1))
        offsets = np.searchsorted(char_indices, characters.offsets)
        # Left-pad each text with blanks so that n-grams do not cross text boundaries.
        padding = MAX_NGRAM_LENGTH - 1
        chunk_ids = segment_ids(np.diff(offsets))
        self._codes = np.insert(
            (characters.codes * is_letter)[char_indices],
            np.repeat(offsets[:-1], padding),
            0,
        )
        self._ends = np.arange(len(char_indices)) + (chunk_ids + 1) * padding
        self.owners = characters.owners[chunk_ids]

    def buckets(self, positions: slice) -> list[np.ndarray]:
        """Return the hash buckets of the n-grams ending at ``positions``, as one array per n-gram length."""
        ends = self._ends[positions]
        hashes = np.ones(len(ends), np.uint64)
        buckets = []
        for lag in range(MAX_NGRAM_LENGTH):
            hashes = hashes * HASH_MULTIPLIER + self._codes.take(ends - lag)
            buckets.append(hash_to_bucket(hashes, HASH_BITS))
        return buckets


def _extract_ngrams(texts: pa.Array) -> Iterator[_Ngrams]:
    return map(_Ngrams, CharacterBlock.in_blocks(texts, lower_case=True))


def _compute_margins(
    texts: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (text, bit) margins and the scale factor for each text's n-gram counts (0 if it has no letters)."""
    totals = np.zeros((len(texts), weights.shape[1]))
    sizes = np.zeros(len(texts))
    batch_size = _MAX_GATHERED_WEIGHTS // max(weights.shape[1], 1)
    for ngrams in _extract_ngrams(texts):
        sizes += np.bincount(ngrams.owners, minlength=len(texts))
        for start in range(0, len(ngrams.owners), batch_size):
            text_ids = ngrams.owners[positions := slice(start, start + batch_size)]
            gathered_weights = sum(
                weights.take(buckets, axis=0) for buckets in ngrams.buckets(positions)
            )
            text_starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
            totals[text_ids[text_starts]] += np.add.reduceat(
                gathered_weights, text_starts, dtype=np.float64
            )
    scale = np.sqrt(np.minimum(sizes, SNIPPET_CHARS)) / np.maximum(sizes, 1)
    return totals * scale[:, None], scale


def _compute_gradient(
    snippets: pa.Array, weights: np.ndarray, target_bits: np.ndarray
) -> np.ndarray:
    """Compute the cross-entropy gradient for all bit classifiers."""
    margins, scale = _compute_margins(snippets, weights)
    errors = (sigmoid(margins) - target_bits) * scale[:, None]
    gradient = np.zeros_like(weights)
    for ngrams in _extract_ngrams(snippets):
        buckets = np.concatenate(ngrams.buckets(slice(None)))
        for bit, error in enumerate(errors.T):
            gradient[:, bit] += np.bincount(
                buckets, np.tile(error[ngrams.owners], MAX_NGRAM_LENGTH), len(weights)
            )
    return gradient


class LanguageModel(NamedTuple):
    """A language identification model with classifier ``weights`` (bucket, bit) and ``reliability`` (language, bit)."""

    languages: list[str]
    weights: np.ndarray
    reliability: np.ndarray

    def predict(
        self, text: Column | str = "text", min_score_margin: float = MIN_SCORE_MARGIN
    ) -> Column:
        """Return a ``lang, score, ambiguous`` struct column with scores in [0, 1]. Ties are broken by language name.

        Null texts and texts without letters are labeled ``und``, marked ambiguous and scored 0. The same applies
        to every text if the model had no training data.
        """
        return make_batched_udf(
            lambda texts: self._predict(texts, min_score_margin), _PREDICTION_SCHEMA
        )(text)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return (text, language) softmax scores that decrease with the weighted loss against each codeword."""
        is_one = build_codewords(len(self.languages)) > 0
        distances = np.logaddexp(0, -margins) @ (self.reliability * is_one).T
        distances += np.logaddexp(0, margins) @ (self.reliability * ~is_one).T
        # Two codewords differ in about half of their bits, so twice the distance acts as a negative log-likelihood.
        odds = np.exp(
            2 * (distances.min(axis=1, keepdims=True, initial=np.inf) - distances)
        )
        return odds / odds.sum(axis=1, keepdims=True)

    def _predict(self, texts: pa.Array, min_score_margin: float) -> pa.Array:
        margins, scale = _compute_margins(texts, self.weights)
        # Prepend two zero columns to serve as the top two scores when no language has a positive score.
        scores = np.pad(
            self.decode(margins).round(9) * (scale > 0)[:, None], [(0, 0), (2, 0)]
        )
        predicted_languages = pa.array(
            [UNDETERMINED, UNDETERMINED, *self.languages]
        ).take(scores.argmax(axis=1))
        second_best, best = np.sort(scores, axis=1)[:, -2:].T
        return pa.StructArray.from_arrays(
            [predicted_languages, best, best - second_best < min_score_margin],
            ["lang", "score", "ambiguous"],
        )


def fit_language_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Fit a language identification model from ``doc_id, label`` rows, where each label is a language.

    The training set is drawn by ``sample_training_data`` and limited by ``max_rows`` and ``max_bytes``.
    """
    string_labels = labels.select("doc_id", F.col("label").cast("string"))
    sample = (
        sample_training_data(documents, string_labels, max_rows, max_bytes, seed)
        .select("doc_id", "label", "text")
        .collect()
    )
    languages = sorted({row.label for row in sample})
    codewords = build_codewords(len(languages))
    weights = np.zeros((2**HASH_BITS, codewords.shape[1]), np.float32)
    rng = np.random.default_rng(seed)
    examples = [
        (snippet, languages.index(row.label))
        for row in sorted(sample)
        for snippet in _split_into_snippets(row.text, rng)
    ]
    if len(languages) < 2:
        return LanguageModel(languages, weights, np.ones(codewords.shape))

    snippets = pa.array([snippet for snippet, _ in examples])
    class_ids = np.array([class_id for _, class_id in examples])
    validation_indices, train_indices = np.split(
        rng.permutation(len(examples)), [len(examples) // 10]
    )
    _fit_bit_classifiers(
        weights,
        snippets.take(train_indices),
        codewords[class_ids[train_indices]] > 0,
        rng,
    )
    is_correct = (
        _compute_margins(snippets.take(validation_indices), weights)[0]
        * codewords[class_ids[validation_indices]]
        > 0
    )
    one_hot_labels = np.eye(len(languages))[class_ids[validation_indices]].T
    accuracy = (one_hot_labels @ is_correct + 1) / (
        one_hot_labels.sum(axis=1, keepdims=True) + 2
    )
    return LanguageModel(
        languages, weights, accuracy / accuracy.sum(axis=1, keepdims=True)
    )


def _split_into_snippets(text: str, rng: np.random.Generator) -> list[str]:
    return [
        snippet
        for _, snippet in chunk_at_spaces(
            text, lambda: int(rng.integers(SNIPPET_CHARS // 8, SNIPPET_CHARS))
        )
    ]


def _fit_bit_classifiers(
    weights: np.ndarray,
    snippets: pa.Array,
    target_bits: np.ndarray,
    rng: np.random.Generator,
) -> None:
    n_steps = max(MIN_STEPS, N_EPOCHS * len(snippets) // BATCH_SNIPPETS)
    optimizer = Adam([weights], LEARNING_RATE, n_steps)
    for batch in iter_minibatches(len(snippets), BATCH_SNIPPETS, n_steps, rng):
        optimizer.step(
            [_compute_gradient(snippets.take(batch), weights, target_bits[batch])]
        )

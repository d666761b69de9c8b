"""Document quality scoring with attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Labels are document-level, but a single passage can make a document low quality. The model therefore encodes each
passage, pools the encodings with gated attention and scores the result. All three stages are trained jointly.
Scoring runs in a single pass over the full texts with no shuffle.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.llm.batches import (
    as_lists,
    make_batched_udf,
    sizes_to_offsets,
    segment_ids,
    segment_positions,
    value_lengths,
)
from outskirts.llm.passages import N_FEATURES, extract_passage_features
from outskirts.llm.training import Adam, iter_minibatches, sigmoid, sample_training_data
from outskirts.params import DEFAULT_SEED

MIN_SCORE = 0.3

MAX_SAMPLE_ROWS = 10_000
MAX_SAMPLE_BYTES = 16 * 2**20

ENCODING_WIDTH = 32
ATTENTION_WIDTH = 16

N_STEPS = 1_500
BATCH_DOCUMENTS = 48
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4


class AttentionNetwork(NamedTuple):
    """Parameters of a gated attention network, with its forward and backward passes.

    ``features`` has one row per passage, and ``passage_counts`` gives the size of each document's bag.
    """

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray

    @classmethod
    def untrained(cls, prior: float, rng: np.random.Generator) -> Self:
        """Initialize a network that predicts ``prior`` for every document."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(scale=shape[0] ** -0.5, size=shape)

        return cls(
            init_weights(N_FEATURES, ENCODING_WIDTH),
            np.zeros(ENCODING_WIDTH),
            init_weights(ENCODING_WIDTH, ATTENTION_WIDTH),
            init_weights(ENCODING_WIDTH, ATTENTION_WIDTH),
            init_weights(ATTENTION_WIDTH),
            np.zeros(ENCODING_WIDTH),
            np.log([prior / (1 - prior)]),
        )

    def forward(
        self, features: np.ndarray, passage_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return document scores, passage attention weights and the activations needed by ``gradients``."""
        bag_starts = sizes_to_offsets(passage_counts)[:-1]
        bag_ids = segment_ids(passage_counts)
        encoded = np.tanh(features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = sigmoid(encoded @ self.gate)
        attention_logits = (content * gate) @ self.attention
        weights = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, bag_starts)[bag_ids]
        )
        weights /= np.add.reduceat(weights, bag_starts)[bag_ids]
        pooled = np.add.reduceat(weights[:, None] * encoded, bag_starts)
        return (
            sigmoid(pooled @ self.head + self.head_bias),
            weights,
            encoded,
            content,
            gate,
            pooled,
        )

    def gradients(
        self,
        features: np.ndarray,
        passage_counts: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> Self:
        """Compute the gradients of the document-level cross-entropy loss, weighted by ``sample_weights``."""
        scores, weights, encoded, content, gate, pooled = self.forward(
            features, passage_counts
        )
        bag_ids = segment_ids(passage_counts)
        d_logit = sample_weights * (scores - labels)
        d_passage_logits = d_logit[bag_ids] * weights
        d_attention_logits = d_passage_logits * (
            encoded @ self.head - (pooled @ self.head)[bag_ids]
        )
        d_gated = np.outer(d_attention_logits, self.attention)
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            np.outer(d_passage_logits, self.head)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_encoded *= 1 - encoded**2
        return AttentionNetwork(
            features.T @ d_encoded,
            d_encoded.sum(axis=0),
            encoded.T @ d_content,
            encoded.T @ d_gate,
            d_attention_logits @ (content * gate),
            d_logit @ pooled,
            d_logit.sum(keepdims=True),
        )


class QualityModel(NamedTuple):
    """Exposes a trained network as Column expressions that depend only on the text. Null is treated as empty."""

    network: AttentionNetwork

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is high quality."""

        def score_batch(texts: pa.Array) -> pa.Array:
            # Floating-point error in matrix products varies by batch, so round to give identical texts the same score.
            return pa.array(
                self.network.forward(*extract_passage_features(texts))[0].round(9)
            )

        return make_batched_udf(score_batch, "double")(text)

    def attention(self, text: Column | str = "text") -> Column:
        """Return the attention weights of the text's equal-length passages, showing which ones drive the score."""

        def compute_attention_weights(texts: pa.Array) -> pa.Array:
            features, passage_counts = extract_passage_features(texts)
            return as_lists(
                self.network.forward(features, passage_counts)[1], passage_counts
            )

        return make_batched_udf(compute_attention_weights, "array<double>")(text)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Fit a quality model from ``doc_id, label`` rows, where 1 is high quality and 0 is low quality.

    The training set is drawn by ``sample_training_data`` and limited by ``max_rows`` and ``max_bytes``. Unless both
    classes are present, the model always predicts the smoothed positive rate, which is 0.5 if there are no labels.
    """
    sample = sample_training_data(documents, labels, max_rows, max_bytes, seed)
    passage_features = make_batched_udf(_extract_flat_features, "array<float>")(
        "text"
    ).alias("passages")
    bags = sample.select(
        "doc_id", F.col("label").cast("double"), "weight", passage_features
    ).toArrow()
    targets = bags["label"].to_numpy()
    sample_weights = bags["weight"].to_numpy()
    rng = np.random.default_rng(seed)
    network = AttentionNetwork.untrained(
        (sample_weights @ targets + 1) / (sample_weights.sum() + 2), rng
    )
    if len(set(targets)) < 2:
        return QualityModel(network)

    features = (
        bags["passages"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    )
    passage_counts = value_lengths(bags["passages"]) // N_FEATURES
    bag_offsets = sizes_to_offsets(passage_counts)
    feature_means = features.mean(axis=0, dtype=np.float64).round(6)
    doc_id_order = np.lexsort([targets, bags["doc_id"].to_numpy()])
    optimizer = Adam(network, LEARNING_RATE, N_STEPS)
    for sampled_indices in iter_minibatches(len(bags), BATCH_DOCUMENTS, N_STEPS, rng):
        batch = doc_id_order[sampled_indices]
        passage_indices = np.repeat(
            bag_offsets[batch], passage_counts[batch]
        ) + segment_positions(passage_counts[batch])
        batch_weights = sample_weights[batch] / sample_weights[batch].sum()
        gradients = network.gradients(
            features[passage_indices] - feature_means,
            passage_counts[batch],
            targets[batch],
            batch_weights,
        )
        optimizer.step(
            gradient + WEIGHT_DECAY * param
            for gradient, param in zip(gradients, network, strict=True)
        )
    return QualityModel(
        network._replace(
            encoder_bias=network.encoder_bias - feature_means @ network.encoder
        )
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text scores at least ``min_score``, preserving all columns and any duplicates."""
    return documents.filter(model.score() >= min_score)


def _extract_flat_features(texts: pa.Array) -> pa.Array:
    features, passage_counts = extract_passage_features(texts)
    return as_lists(features.astype(np.float32).ravel(), passage_counts * N_FEATURES)

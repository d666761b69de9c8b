"""Split texts into passages and extract a fixed-length, language-agnostic feature vector for each."""

import numpy as np
import pyarrow as pa

from outskirts.llm.batches import segment_ids, segment_positions
from outskirts.llm.characters import HASH_MULTIPLIER, CharacterBlock, hash_to_bucket

PASSAGE_CHARS = 512

_N_CHAR_CLASSES = 8
_MAX_WORD_LENGTH = 16
_WORD_HASH_BITS = 6

# Character-class bigrams, word lengths, hashed words, three repetition features, passage length and text length.
N_FEATURES = _N_CHAR_CLASSES**2 + _MAX_WORD_LENGTH + 2**_WORD_HASH_BITS + 5


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a (passage, feature) matrix and the number of passages per text.

    Each text is split evenly into passages. A null or empty text yields one empty passage.
    """
    features, text_ids = zip(
        *map(_extract_block_features, CharacterBlock.in_blocks(texts)), strict=True
    )
    return np.concatenate(features), np.bincount(np.concatenate(text_ids))


def _extract_block_features(
    characters: CharacterBlock,
) -> tuple[np.ndarray, np.ndarray]:
    text_sizes = np.diff(characters.offsets)
    passage_counts = -(-text_sizes // PASSAGE_CHARS)
    text_indices = segment_ids(passage_counts)
    passage_starts = (
        characters.offsets[text_indices]
        + segment_positions(passage_counts)
        * text_sizes[text_indices]
        // passage_counts[text_indices]
    )
    passage_sizes = np.diff(passage_starts, append=len(characters.codes))

    char_classes = characters.each(_classify_chars)
    word_starts, word_ends = characters.runs(char_classes > 1)
    n_words = np.diff(
        np.searchsorted(word_starts, passage_starts), append=len(word_starts)
    )
    word_hashes = characters.hashes(word_starts, word_ends)
    word_text_indices = np.repeat(text_indices, n_words)
    word_keys = word_hashes * HASH_MULTIPLIER + word_text_indices.view(np.uint64)
    is_consecutive_repeat, is_repeated_trigram = np.zeros((2, len(word_hashes)), bool)
    is_consecutive_repeat[1:] = word_keys[1:] == word_keys[:-1]
    is_repeated_trigram[2:] = _is_duplicate(
        (word_keys[:-2] * HASH_MULTIPLIER + word_keys[1:-1]) * HASH_MULTIPLIER
        + word_keys[2:]
    )
    features = [
        _sqrt_frequencies(
            np.roll(char_classes, 1) * _N_CHAR_CLASSES + char_classes,
            _N_CHAR_CLASSES**2,
            passage_sizes,
        ),
        _sqrt_frequencies(
            np.minimum(word_ends - word_starts, _MAX_WORD_LENGTH) - 1,
            _MAX_WORD_LENGTH,
            n_words,
        ),
        _sqrt_frequencies(
            hash_to_bucket(word_hashes, _WORD_HASH_BITS), 2**_WORD_HASH_BITS, n_words
        ),
        *(
            _sqrt_frequencies(flags, 2, n_words)[:, 1]
            for flags in (
                is_consecutive_repeat,
                _is_duplicate(word_keys),
                is_repeated_trigram,
            )
        ),
        np.log(passage_sizes) / 10,
        np.log(text_sizes[text_indices]) / 10,
    ]
    return np.column_stack(features), characters.owners[text_indices]


def _classify_chars(alphabet: np.ndarray) -> np.ndarray:
    """Classify characters as newline, other whitespace, uppercase, other letter, digit, ``.,;:'``, ``!?`` or other."""
    conditions = [
        alphabet == "\n",
        np.strings.isspace(alphabet),
        np.strings.isupper(alphabet),
        np.strings.isalpha(alphabet),
        np.strings.isdigit(alphabet),
        np.isin(alphabet, list(".,;:'")),
        np.isin(alphabet, list("!?")),
    ]
    return np.select(conditions, range(len(conditions)), len(conditions)).astype(
        np.uint8
    )


def _sqrt_frequencies(
    values: np.ndarray, n_bins: int, segment_sizes: np.ndarray
) -> np.ndarray:
    """Return the square root of each value's relative frequency within each consecutive segment of ``values``."""
    bin_indices = (
        np.repeat(n_bins * np.arange(len(segment_sizes)), segment_sizes) + values
    )
    counts = np.bincount(bin_indices, minlength=n_bins * len(segment_sizes)).reshape(
        -1, n_bins
    )
    return np.sqrt(counts / np.maximum(segment_sizes, 1)[:, None])


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = np.diff(keys[order]) != 0
    is_repeat = np.ones(len(keys), bool)
    is_repeat[np.minimum.reduceat(order, np.flatnonzero(is_run_start))] = False
    return is_repeat

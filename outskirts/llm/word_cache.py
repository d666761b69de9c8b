"""Word-level tokenization cache, so that frequent words are encoded only once."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from outskirts.llm.batches import as_lists, bytes_to_texts, sizes_to_offsets

# Cache size limit per Python worker. Frequent words appear early, so entries are never evicted.
CACHE_BYTES = 16 * 2**20

# Each call scans the whole cache, so it takes this much text to amortize the cost.
CALL_BYTES = 2**21

ID_LISTS = pa.list_(pa.int32())

_WORDS_AT_A_TIME = 2_048


def read_tokenizer_file(path: str) -> bytes:
    """Read a local tokenizer file. Relative paths are resolved against ``TOKENIZER_DIR``, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


class WordCache:
    """Caches the token ids returned by a function that maps an array of words to an ``ID_LISTS`` array."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], ID_LISTS)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.Array:
        """Return token ids for each text from ``texts_to_bytes``. Tokens must not span an ``is_word_start`` boundary."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = bytes_to_texts(data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary)
        word_indices = words.indices.to_numpy()
        id_offsets = ids.offsets.to_numpy()
        token_counts = np.diff(id_offsets)[word_indices]
        output_offsets = sizes_to_offsets(token_counts)
        gather_indices = np.repeat(
            id_offsets[word_indices] - output_offsets[:-1], token_counts
        ) + np.arange(output_offsets[-1])
        return as_lists(
            ids.values.to_numpy()[gather_indices],
            np.diff(output_offsets[np.searchsorted(boundaries, offsets)]),
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self._words, value_set=distinct_words)
        slots = np.full(len(distinct_words), -1)
        slots[match_indices.drop_null().to_numpy()] = np.flatnonzero(
            match_indices.is_valid()
        )
        misses = distinct_words.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses[start : start + _WORDS_AT_A_TIME]
            for start in range(0, len(misses), _WORDS_AT_A_TIME)
        )
        ids = pa.concat_arrays([self._ids, *map(self._encode_words, batches)])
        if self._words.nbytes + misses.nbytes + ids.nbytes <= CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(slots)

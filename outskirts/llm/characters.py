"""Batches of text as flat code point arrays, used for classifier feature extraction."""

from collections.abc import Callable, Iterator
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from outskirts.llm.batches import (
    SLICE_SIZE,
    to_python_strings,
    slice_by_size,
    sizes_to_offsets,
)

# Fibonacci hashing constant: 2**64 divided by the golden ratio, an odd number with well-mixed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))


def hash_to_bucket(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Map unsigned hashes to bucket indexes below ``2 ** n_bits``."""
    return (hashes * HASH_MULTIPLIER >> np.uint64(64 - n_bits)).view(np.int64)


def chunk_at_spaces(
    text: str, next_max_length: Callable[[], int]
) -> Iterator[tuple[int, str]]:
    """Yield (offset, chunk) pairs of up to ``next_max_length()`` characters, splitting before a space if possible."""
    start = 0
    while (end := start + next_max_length()) < len(text):
        if (space_index := text.rfind(" ", start + 1, end)) > 0:
            end = space_index
        yield start, text[start:end]
        start = end
    yield start, text[start:]


class CharacterBlock:
    """Newline-terminated text chunks, concatenated into the code point array ``codes``.

    ``offsets`` holds the chunk boundaries, ``owners`` each chunk's source row, and ``origins`` its offset in that text.
    """

    def __init__(
        self,
        row_indexes: tuple[int, ...],
        source_offsets: tuple[int, ...],
        chunks: tuple[str, ...],
    ):
        self.owners = np.array(row_indexes)
        self.origins = np.array(source_offsets)
        self.codes = np.frombuffer("\n".join([*chunks, ""]).encode("utf-32-le"), "<u4")
        self.offsets = sizes_to_offsets([len(chunk) + 1 for chunk in chunks])

    @classmethod
    def in_blocks(cls, texts: pa.Array, lower_case: bool = False) -> Iterator[Self]:
        """Yield blocks covering ``texts`` in order. Only texts longer than ``SLICE_SIZE`` are split, to bound memory."""
        strings = to_python_strings(
            (pc.utf8_lower(texts) if lower_case else texts).fill_null("")
        )
        chunks = [
            (row, *chunk)
            for row, text in enumerate(strings)
            for chunk in chunk_at_spaces(text, lambda: SLICE_SIZE)
        ]
        for block_slice in slice_by_size(
            np.array([len(chunk) for _, _, chunk in chunks], np.int64), SLICE_SIZE
        ):
            yield cls(*zip(*chunks[block_slice], strict=True))

    def each(self, func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply a vectorized string function, such as ``np.strings.isalpha``, to every character."""
        is_present = np.zeros(self.codes.max() + 1, bool)
        is_present[self.codes] = True
        results = func(np.flatnonzero(is_present).astype("<u4").view("<U1"))
        lookup_table = np.zeros(len(is_present), results.dtype)
        lookup_table[is_present] = results
        return lookup_table.take(self.codes)

    @staticmethod
    def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end offsets of each run of True values in ``mask``."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        return boundaries[::2].copy(), boundaries[1::2].copy()

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return position-independent polynomial rolling hashes of the given substrings."""
        prefix_hashes, inverse_powers = self._rolling
        return (prefix_hashes[ends] - prefix_hashes[starts]) * inverse_powers[starts]

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_hashes = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(
            np.full(len(self.codes), HASH_MULTIPLIER).cumprod() * self.codes,
            out=prefix_hashes[1:],
        )
        return (
            prefix_hashes,
            np.full(len(self.codes), _HASH_MULTIPLIER_INVERSE).cumprod(),
        )

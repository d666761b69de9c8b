"""Wavelet matrix (Claude and Navarro, 2012): a sequence stored as one bit plane per symbol bit.

Each plane holds one bit of every symbol. Symbols are stably partitioned by that bit, zeros first, to give the
next plane's order, so rank maps a position down to the next plane and select maps it back up.
"""

from functools import cached_property
from typing import Self

import numpy as np

from outskirts.llm.batches import sizes_to_offsets

# One cumulative popcount is stored per block, for a space overhead of 12.5%.
BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS


def _low_bits_mask(n_bits: np.ndarray | int) -> np.ndarray:
    return ~(np.uint64(2**64 - 1) << np.clip(n_bits, 0, 64).astype(np.uint64))


def _n_blocks(length: int) -> int:
    return length // BLOCK_BITS + 1


class BitPlane:
    """A bit vector of ``length`` bits, stored as a (block, word) array, with vectorized rank and select."""

    def __init__(self, blocks: np.ndarray, length: int):
        self.blocks = blocks
        self._length = length

    @classmethod
    def of(cls, bits: np.ndarray) -> Self:
        padded = np.pad(bits, (0, _n_blocks(len(bits)) * BLOCK_BITS - len(bits)))
        return cls(
            np.packbits(padded, bitorder="little").view("<u8").reshape(-1, BLOCK_WORDS),
            len(bits),
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return sizes_to_offsets(
            np.bitwise_count(self.blocks).sum(axis=1, dtype=np.int64)
        )

    @property
    def n_zeros(self) -> int:
        return self._length - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            self.blocks.view(np.uint8), count=self._length, bitorder="little"
        ).view(bool)

    def bit_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        masked_words = self.blocks[block] & _low_bits_mask(
            bit_offset[:, None] - 64 * np.arange(BLOCK_WORDS)
        )
        return self._ones_before[block] + np.bitwise_count(masked_words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th (zero-based) occurrence of ``bit`` for each k in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        ranks = ranks - block_ranks[block]
        words = self.blocks[block] if bit else ~self.blocks[block]
        counts = np.bitwise_count(words)
        is_skipped = counts.cumsum(axis=1, dtype=np.int16) <= ranks[:, None]
        ranks -= (counts * is_skipped).sum(axis=1, dtype=np.int64)
        word_index = is_skipped.sum(axis=1)
        word = words[np.arange(len(words)), word_index]
        bit_offset = np.zeros(len(words), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            n_lower = np.bitwise_count(word >> bit_offset & _low_bits_mask(width))
            in_upper_half = n_lower <= ranks
            ranks -= n_lower * in_upper_half
            bit_offset += np.uint64(width) * in_upper_half
        return BLOCK_BITS * block + 64 * word_index + bit_offset.astype(np.int64)

    def descend(self, positions: np.ndarray, bit: np.ndarray | int) -> np.ndarray:
        """Return the next plane's index of the first symbol with this ``bit`` at or after each position."""
        ones = self.rank(positions)
        return np.where(bit, self.n_zeros + ones, positions - ones)


class WaveletMatrix:
    """A sequence of token ids, each encoded as its index in ``alphabet``. Planes start at the most significant bit."""

    def __init__(self, alphabet: np.ndarray, planes: list[BitPlane], length: int):
        self.alphabet = alphabet
        self.planes = planes
        self.length = length

    @classmethod
    def of(cls, tokens: np.ndarray) -> Self:
        """Build from tokens. Frequent tokens get small symbols, which keeps the upper planes sparse and compressible."""
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols, planes = token_to_symbol[tokens], []
        for shift in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            bits = symbols & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        return cls(alphabet.astype(np.int32), planes, len(tokens))

    @classmethod
    def from_bytes(cls, alphabet: np.ndarray, data: bytes, length: int) -> Self:
        planes = np.frombuffer(data, "<u8").reshape(-1, _n_blocks(length), BLOCK_WORDS)
        return cls(alphabet, [BitPlane(blocks, length) for blocks in planes], length)

    def to_bytes(self) -> bytes:
        return b"".join(plane.blocks.tobytes() for plane in self.planes)

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, avoiding a rank query per token."""
        symbols = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            reordered = np.empty_like(symbols)
            reordered[np.flatnonzero(~bits)] = symbols[: plane.n_zeros]
            reordered[np.flatnonzero(bits)] = symbols[plane.n_zeros :] | (1 << shift)
            symbols = reordered
        return self.alphabet[symbols]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bit_at(positions)
            symbols = symbols << 1 | bits
            positions = plane.descend(positions, bits)
        return self.alphabet[symbols]

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``token`` in ``[start, stop)``."""
        first, end = self._bottom_range(
            token, start, self.length if stop is None else stop
        )
        return int(end - first)

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th (zero-based) occurrence of ``token`` for each k in ``ranks``."""
        positions = self._bottom_range(token, 0, self.length)[0] + ranks
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        """Return the token's (plane, bit) pairs, or an empty list if it is not in the alphabet."""
        top_bit = len(self.planes) - 1
        symbols = np.flatnonzero(self.alphabet == token).tolist()
        return [
            (plane, symbol >> (top_bit - level) & 1)
            for symbol in symbols
            for level, plane in enumerate(self.planes)
        ]

    def _bottom_range(self, token: int, start: int, stop: int) -> np.ndarray:
        path = self._path(token)
        bounds = np.clip([start, max(start, stop) if path else start], 0, self.length)
        for plane, bit in path:
            bounds = plane.descend(bounds, bit)
        return bounds

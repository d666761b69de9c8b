"""Apply a ``tokenizers`` tokenizer to Arrow arrays, matching the library's output exactly.

Byte-level tokenizers never merge a visible character with following whitespace, or a letter with following
punctuation, so each distinct word only needs to be encoded once. Other tokenizers encode whole texts.
"""

import json
import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from outskirts.llm.batches import (
    as_lists,
    to_python_strings,
    sizes_to_offsets,
    value_lengths,
    texts_to_bytes,
)
from outskirts.llm.word_cache import ID_LISTS, WordCache


class TextEncoder:
    """Encodes texts as lists of token ids, without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: bytes):
        # Each task has one core, so the library's threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_words = _splits_words(json.loads(tokenizer_json))
        self._cache = WordCache(
            self._encode_together if self._splits_words else self._encode_each
        )
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._n_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = texts_to_bytes(texts.fill_null(""))
        return self._cache.encode(
            data, offsets, _find_word_starts(data) & self._splits_words
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            to_python_strings(texts), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], ID_LISTS)

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Encode words as one newline-delimited text, which is twice as fast as encoding them individually.

        Words that share a token with a delimiter are re-encoded individually.
        """
        [encoding] = self._tokenizer.encode_batch_fast(
            ["\n".join(to_python_strings(words))], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        token_bounds = sizes_to_offsets(self._n_bytes[ids])
        word_bounds = sizes_to_offsets(
            np.insert(value_lengths(words), np.arange(1, len(words)), 1)
        )
        token_indices = np.searchsorted(token_bounds, word_bounds)
        crosses_boundary = (
            (token_bounds[token_indices] != word_bounds).reshape(-1, 2).any(axis=1)
        )
        encoded_segments = as_lists(ids, np.diff(token_indices))
        take_indices = np.where(
            crosses_boundary,
            len(encoded_segments) + crosses_boundary.cumsum() - 1,
            2 * np.arange(len(words)),
        )
        return pa.concat_arrays(
            [encoded_segments, self._encode_each(words.filter(crosses_boundary))]
        ).take(take_indices)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that always start a new byte-level token. Covers only cases that are cheap to detect."""
    prev_byte = np.roll(data, 1)
    second_prev_byte = np.roll(data, 2)
    # No two-byte character from U+00C0 on is whitespace. Up to U+00FF, all except U+00D7 and U+00F7 are letters.
    follows_non_whitespace = (prev_byte > 0x20) & (prev_byte < 0x7F) | (
        second_prev_byte >= 0xC3
    )
    follows_letter = ((prev_byte | 0x20) - ord("a") < 26) | (
        second_prev_byte == 0xC3
    ) & (prev_byte | 0x20 != 0xB7)
    return follows_non_whitespace & (
        (data == ord(" ")) | (data == ord("\n"))
    ) | follows_letter & (data < ord("0"))


def _splits_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = pre_tokenizer.get("add_prefix_space") or config.get("normalizer")
    has_simple_added_tokens = all(
        re.fullmatch("[0-~]+", token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config.get("added_tokens") or ()
    )
    return is_byte_level and has_simple_added_tokens and not alters_text

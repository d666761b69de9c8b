"""Column functions for SentencePiece encoding and decoding that match the library's output exactly.

The library is only used to load the vocabulary from the model file; ``BacktrackingTokenizer`` does the encoding.
Only the model type used by large language models is supported: byte-pair encoding (BPE) with byte fallback,
an added leading space, and no other normalisation.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from outskirts.llm.backtracking import BacktrackingTokenizer
from outskirts.llm.batches import (
    WorkerLocal,
    as_lists,
    to_python_strings,
    make_batched_udf,
    sizes_to_offsets,
    value_lengths,
    texts_to_bytes,
)
from outskirts.llm.text import null_to_empty
from outskirts.llm.word_cache import (
    CALL_BYTES,
    ID_LISTS,
    WordCache,
    read_tokenizer_file,
)

MODEL_FILE = "piece_bpe_32k.model"

# SentencePiece's symbol for a space. It is also treated as a space when it appears in input text.
_SPACE_MARKER = "▁"

# Contains whitespace, mixed case and compatibility characters to detect unsupported normalisation.
_PROBE_TEXT = (
    " Unrepresentative  ﬁndings,\tＡnd e\N{COMBINING ACUTE ACCENT} \N{TEST TUBE} \n"
)

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceCodec:
    """Executor-side codec that converts between Arrow arrays of texts and token id lists."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        scores, surfaces = {}, []
        self._piece_ids, self._byte_ids = {}, {}
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id).replace(_SPACE_MARKER, " ")
            if processor.is_byte(token_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = token_id
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                surfaces.append(piece.encode())
                scores[piece], self._piece_ids[piece] = (
                    processor.get_score(token_id),
                    token_id,
                )
        # The second half of the lookup table holds the start-of-text surface forms, without the added space.
        initial_surfaces = list(surfaces)
        for piece, token_id in self._piece_ids.items():
            initial_surfaces[token_id] = piece.removeprefix(" ").encode()
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())
        self._is_visible = np.array([bool(surface) for surface in surfaces])
        self._stays_in_words = not any(" " in piece.lstrip(" ") for piece in scores)
        self._splitter = BacktrackingTokenizer(scores)
        self._cache = WordCache(
            lambda words: pa.array(
                map(self._encode_word, to_python_strings(words)), ID_LISTS
            )
        )
        if len(self._byte_ids) != 256 or self.encode(
            pa.array([_PROBE_TEXT])
        ).to_pylist() != [processor.encode(_PROBE_TEXT)]:
            raise ValueError(
                "need a byte-pair model with byte fallback that only adds a leading space to its texts"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(
            texts.cast(pa.string()).fill_null(""), _SPACE_MARKER, " "
        )
        data, offsets = texts_to_bytes(
            pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        )
        is_space = data == ord(" ")
        return self._cache.encode(
            data, offsets, is_space & ~np.roll(is_space, 1) & self._stays_in_words
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._is_visible):
            raise ValueError(f"ids must lie between 0 and {len(self._is_visible) - 1}")
        offsets = sizes_to_offsets(value_lengths(id_lists))
        visible_indices = np.flatnonzero(self._is_visible[ids])
        visible_offsets = np.searchsorted(visible_indices, offsets)
        # Control tokens decode to an empty string, but the bytes on either side must not combine into one character.
        bounds = np.union1d(offsets, np.flatnonzero(~self._is_visible[ids]))
        ids = ids.copy()
        ids[visible_indices[visible_offsets[:-1][np.diff(visible_offsets) > 0]]] += len(
            self._is_visible
        )
        segments = _decode_utf8(
            pc.binary_join(as_lists(self._surfaces.take(ids), np.diff(bounds)), b"")
        )
        return pc.binary_join(
            as_lists(segments, np.diff(np.searchsorted(bounds, offsets))), ""
        )

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for piece in self._splitter.split(word):
            if (token_id := self._piece_ids.get(piece)) is None:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
            else:
                ids.append(token_id)
        return ids


def _decode_utf8(byte_strings: pa.Array) -> pa.Array:
    try:
        return byte_strings.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            data.decode(errors="surrogateescape") for data in byte_strings.to_pylist()
        )
        return pa.array(
            [_ESCAPED_BYTE.sub("\N{REPLACEMENT CHARACTER}", text) for text in escaped],
            pa.string(),
        )


class SentencePieceTokenizer:
    """A SentencePiece model distributed to the executors. Methods process one full text per row, with no shuffle."""

    def __init__(self, spark: SparkSession, model_path: str = MODEL_FILE):
        self._codec = WorkerLocal(spark, PieceCodec, read_tokenizer_file(model_path))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without BOS or EOS tokens. Null or empty text yields an empty array."""
        return make_batched_udf(
            lambda texts: self._codec.get().encode(texts), "array<int>", CALL_BYTES
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, omitting control tokens and replacing each invalid UTF-8 byte with U+FFFD.

        A null array yields an empty string. An out-of-vocabulary id raises an error.
        """
        return make_batched_udf(
            lambda id_lists: self._codec.get().decode(id_lists), "string"
        )(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids`` and their ``decoded`` text, using one Python worker instead of two."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._codec.get().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, self._codec.get().decode(ids)], ["ids", "decoded"]
            )

        return make_batched_udf(
            encode_and_decode, "struct<ids: array<int>, decoded: string>", CALL_BYTES
        )(text)


def encode_documents(documents: DataFrame, model_path: str = MODEL_FILE) -> DataFrame:
    """Add token ``ids`` and a ``round_trip`` flag indicating whether they decode to the original text.

    All rows are preserved, including duplicates and rows with nulls. Only texts containing the space marker
    U+2581 fail the round trip. Existing ``ids`` and ``round_trip`` columns are overwritten.
    """
    result = SentencePieceTokenizer(documents.sparkSession, model_path).round_trip(
        "text"
    )
    return documents.withColumns(
        {"ids": result["ids"], "round_trip": result["decoded"] == null_to_empty("text")}
    )

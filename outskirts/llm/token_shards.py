"""Store a tokenized corpus as shards that can be read back, or searched without unpacking.

The token ids of all documents form one sequence, in ascending ``doc_id`` order. ``<path>/shards`` has one
Zstandard-compressed Parquet file per shard, whose single row holds a contiguous range of whole documents as a
``WaveletMatrix``, with their ids and lengths. ``<path>/manifest`` records each shard's start offset in the
sequence. Spark writes both, so any shared storage works and task retries leave no partial output.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.llm.batches import (
    SLICE_SIZE,
    WorkerLocal,
    as_lists,
    slice_by_size,
    sizes_to_offsets,
    set_default_arrow_batch_bytes,
    value_lengths,
)
from outskirts.llm.text_encoder import TextEncoder
from outskirts.llm.wavelet import WaveletMatrix
from outskirts.llm.word_cache import CALL_BYTES, read_tokenizer_file
from outskirts.operators.ordering import with_row_index
from outskirts.operators.skew import lookup_join
from outskirts.params import parse_positive_int

TOKENIZER_FILE = "byte_bpe_50k.json"

# Target tokens per shard. A shard is closed after the document that reaches this threshold.
SHARD_TOKENS = 2**22

_SHARD_SCHEMA = """shard bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>,
    alphabet array<int>, planes binary"""
_MANIFEST_SCHEMA = "shard bigint, n_tokens bigint, start bigint"


class TokenShards:
    """Reader for the token shards under ``path``. Each method scans the shard files it needs once."""

    def __init__(self, spark: SparkSession, path: str):
        self._files = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")

    def documents(self, packed: bool = False) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids``. If ``packed``, the ids are serialized as little-endian uint32 bytes."""
        build_ids_array = _tokens_to_binary if packed else as_lists

        def unpack_documents(
            shard: pa.StructScalar, matrix: WaveletMatrix, shard_start: int
        ) -> Iterator[list]:
            doc_ids = shard["doc_ids"].values
            lengths = shard["lengths"].values.to_numpy()
            tokens = matrix.tokens()
            offsets = sizes_to_offsets(lengths)
            for row_slice in slice_by_size(lengths, SLICE_SIZE):
                ids = build_ids_array(
                    tokens[offsets[row_slice.start] : offsets[row_slice.stop]],
                    lengths[row_slice],
                )
                yield [
                    doc_ids[row_slice],
                    shard_start + offsets[row_slice],
                    lengths[row_slice],
                    ids,
                ]

        columns = {"doc_id": "bigint", "start": "bigint", "n_tokens": "bigint"}
        return self._from_each(
            self.manifest,
            unpack_documents,
            **columns,
            ids="binary" if packed else "array<int>",
        )

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return ``position, token`` for positions in ``[start, stop)``."""

        def read_tokens(
            _: pa.StructScalar, matrix: WaveletMatrix, shard_start: int
        ) -> Iterator[list]:
            for positions in _ranges(
                max(start - shard_start, 0), min(stop - shard_start, matrix.length)
            ):
                yield [shard_start + positions, matrix.access(positions)]

        return self._from_each(
            self._overlapping(start, stop), read_tokens, position="bigint", token="int"
        )

    def counts(
        self, tokens: Sequence[int], start: int = 0, stop: int = 2**62
    ) -> DataFrame:
        """Return ``token, n_occurrences`` for ``tokens`` at positions in ``[start, stop)``, omitting zero counts."""
        tokens = np.unique(np.array(tokens, np.int32))

        def count_tokens(
            _: pa.StructScalar, matrix: WaveletMatrix, shard_start: int
        ) -> Iterator[list]:
            yield [
                tokens,
                np.array(
                    [
                        matrix.count(token, start - shard_start, stop - shard_start)
                        for token in tokens
                    ],
                    np.int64,
                ),
            ]

        shard_counts = self._from_each(
            self._overlapping(start, stop), count_tokens, token="int", n="bigint"
        )
        return (
            shard_counts.filter("n > 0")
            .groupBy("token")
            .agg(F.sum("n").alias("n_occurrences"))
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return ``position, doc_id, offset`` for each occurrence of ``token``; ``offset`` is relative to the document."""

        def find_occurrences(
            shard: pa.StructScalar, matrix: WaveletMatrix, shard_start: int
        ) -> Iterator[list]:
            offsets = sizes_to_offsets(shard["lengths"].values.to_numpy())
            for ranks in _ranges(0, matrix.count(token)):
                positions = matrix.select(token, ranks)
                doc_indices = np.searchsorted(offsets, positions, "right") - 1
                yield [
                    shard_start + positions,
                    shard["doc_ids"].values.take(doc_indices),
                    positions - offsets[doc_indices],
                ]

        return self._from_each(
            self.manifest,
            find_occurrences,
            position="bigint",
            doc_id="bigint",
            offset="bigint",
        )

    def _overlapping(self, start: int, stop: int) -> DataFrame:
        return self.manifest.filter(
            (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
        )

    def _from_each(
        self,
        selected_shards: DataFrame,
        read_shard: Callable[..., Iterable[list]],
        **columns: str,
    ) -> DataFrame:
        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.to_struct_array():
                    alphabet = shard["alphabet"].values.to_numpy()
                    planes = shard["planes"].as_buffer()
                    matrix = WaveletMatrix.from_bytes(
                        alphabet, planes, shard["n_tokens"].as_py()
                    )
                    for arrays in read_shard(shard, matrix, shard["start"].as_py()):
                        yield pa.record_batch(arrays, list(columns))

        # The range filter is pushed down to the scan, which skips other files using Parquet statistics.
        min_shard, max_shard = selected_shards.agg(
            F.min("shard"), F.max("shard")
        ).first()
        files = self._files.filter(F.col("shard").between(min_shard, max_shard))
        schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
        return lookup_join(
            files, selected_shards.select("shard", "start"), ["shard"]
        ).mapInArrow(read_partition, schema)


def write_token_shards(
    documents: DataFrame,
    path: str,
    eos_id: int,
    tokenizer_path: str = TOKENIZER_FILE,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenize each full text without special tokens, append ``eos_id``, and write new shards under ``path``.

    A null or empty text yields only the EOS token. Duplicate rows are preserved, and rows with a null
    ``doc_id`` sort first.
    """
    spark, shard_tokens = documents.sparkSession, parse_positive_int(
        "shard_tokens", shard_tokens
    )
    encoder = WorkerLocal(spark, TextEncoder, read_tokenizer_file(tokenizer_path))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_size(value_lengths(batch["text"]), CALL_BYTES)
        )
        encoded = (
            pa.table(
                {"doc_id": chunk["doc_id"], "ids": encoder.get().encode(chunk["text"])}
            )
            for chunk in chunks
        )
        for shard_index, shard_docs in enumerate(
            _group_into_shards(encoded, shard_tokens)
        ):
            yield _build_shard_row(
                TaskContext.get().partitionId() << 32 | shard_index, shard_docs, eos_id
            )

    set_default_arrow_batch_bytes(spark)
    sorted_docs = documents.select(F.col("doc_id").cast("bigint"), "text").orderBy(
        "doc_id", F.xxhash64("text")
    )
    sorted_docs.mapInArrow(build_shards, _SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    ).parquet(f"{path}/shards", compression="zstd")
    sizes = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .select("shard", "n_tokens")
    )
    manifest, _ = with_row_index(sizes, ["shard"], "start", weight="n_tokens")
    manifest.write.parquet(f"{path}/manifest")
    return TokenShards(spark, path)


def _group_into_shards(
    encoded: Iterable[pa.Table], shard_tokens: int
) -> Iterator[pa.Table]:
    buffered, remaining_tokens = [], shard_tokens
    for documents in encoded:
        while len(documents):
            end_offsets = np.cumsum(value_lengths(documents["ids"]) + 1)
            n_docs = min(
                np.searchsorted(end_offsets, remaining_tokens) + 1, len(documents)
            )
            buffered.append(documents[:n_docs])
            documents = documents[n_docs:]
            remaining_tokens = remaining_tokens - end_offsets[n_docs - 1]
            if remaining_tokens <= 0:
                yield pa.concat_tables(buffered)
                buffered, remaining_tokens = [], shard_tokens
    if buffered:
        yield pa.concat_tables(buffered)


def _build_shard_row(shard: int, documents: pa.Table, eos_id: int) -> pa.RecordBatch:
    sizes = value_lengths(documents["ids"])
    matrix = WaveletMatrix.of(
        np.insert(
            documents["ids"].combine_chunks().flatten().to_numpy(),
            np.cumsum(sizes),
            eos_id,
        )
    )
    arrays = {
        "doc_ids": documents["doc_id"].combine_chunks(),
        "lengths": sizes + 1,
        "alphabet": matrix.alphabet,
    }
    list_columns = {
        name: as_lists(values, [len(values)]) for name, values in arrays.items()
    }
    return pa.record_batch(
        {
            "shard": [shard],
            "n_tokens": [matrix.length],
            **list_columns,
            "planes": [matrix.to_bytes()],
        }
    )


def _tokens_to_binary(tokens: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((4 * sizes_to_offsets(lengths)).astype(np.int32)),
        pa.py_buffer(tokens.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _ranges(start: int, stop: int, step: int = 2**16) -> Iterator[np.ndarray]:
    return (
        np.arange(chunk_start, min(chunk_start + step, stop))
        for chunk_start in range(start, stop, step)
    )

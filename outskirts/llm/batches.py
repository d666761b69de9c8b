"""Helpers for processing Arrow batches on executors, in slices that keep NumPy's temporary arrays small."""

import gc
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from outskirts.session import set_defaults

# Target number of text bytes or list elements per kernel call.
SLICE_SIZE = 2**19

# By default Spark lets a batch grow to 64 MB, and the JVM and the Python worker each hold several copies of it.
BATCH_BYTES = 2**22


def set_default_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to ``BATCH_BYTES``, unless a limit is already configured."""
    set_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes``, excluding the last element, sum to at most ``target_size``."""
    bins = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(bins, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the sizes of consecutive segments."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return sizes.fill_null(0).to_numpy().astype(np.int64)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``texts_to_bytes``. The offsets must fall on character boundaries."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert to a list of Python strings. Equivalent to ``to_pylist``, but several times faster."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def as_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` into consecutive segments of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def make_batched_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``kernel`` on whole rows, about ``slice_size`` bytes or elements at a time."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            # Add a fixed per-row overhead, since even very short rows have a cost.
            for row_slice in slice_by_size(value_lengths(batch) + 64, slice_size):
                yield kernel(batch[row_slice])
            pa.default_memory_pool().release_unused()

    set_default_arrow_batch_bytes(SparkSession.active())
    return F.arrow_udf(run, return_type)


class WorkerLocal[T]:
    """An object built lazily from a broadcast model file, once per Python worker, and cached across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[bytes], T], model: bytes
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"model": model})

    def get(self) -> T:
        cache = self._shared.value
        if "built" not in cache:
            # Free any large, now unreachable objects that earlier jobs built in this worker.
            gc.collect()
            cache["built"] = self._build(cache["model"])
        return cache["built"]

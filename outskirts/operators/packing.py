"""Pack numeric rows into binary chunks for iterative steps that repeatedly scan the same points in Python.

Serializing Spark rows to Python costs several times more than the computation in such a scan. Packing
incurs that cost only once.
"""

import io
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Maximum number of values a task buffers while building chunks sized to fit in a CPU cache.
HELD_VALUES = 4_000_000
CHUNK_VALUES = 120_000


def pack_rows(df: DataFrame, by: str | None = None) -> DataFrame:
    """Return the ``by`` column and a binary ``chunk`` of rows sharing that key, without a shuffle.

    Each task flushes its largest group whenever its buffer is full, so output is streamed as input is read.
    """
    keys = [by] if by else []
    max_buffered_rows = HELD_VALUES // len(df.columns)
    chunk_rows = CHUNK_VALUES // len(df.columns)

    def pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffers, sizes = defaultdict(list), Counter()

        def flush_largest_group() -> pd.DataFrame:
            [(key, _)] = sizes.most_common(1)
            del sizes[key]
            np.save(
                chunk := io.BytesIO(),
                np.concatenate(buffers.pop(key)),
                allow_pickle=False,
            )
            return pd.DataFrame(
                [dict.fromkeys(keys, key) | {"chunk": chunk.getvalue()}]
            )

        for batch in batches:
            records = np.asarray(batch.drop(columns=keys).to_records(index=False))
            for key, row_idx in (
                batch.groupby(by).indices.items()
                if by
                else [(None, np.arange(len(batch)))]
            ):
                buffers[key].append(records.take(row_idx))
                sizes[key] += len(row_idx)
            while sizes and (
                sizes.total() > max_buffered_rows or max(sizes.values()) >= chunk_rows
            ):
                yield flush_largest_group()
        while sizes:
            yield flush_largest_group()

    return df.mapInPandas(
        pack_partition, df.selectExpr(*keys, "binary(NULL) AS chunk").schema
    )


def unpack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deserialize each chunk and restore its ``by`` column. Use inside ``mapInPandas`` over packed rows."""
    for batch in batches:
        for row in batch.to_dict("records"):
            yield pd.DataFrame(np.load(io.BytesIO(row.pop("chunk")))).assign(**row)

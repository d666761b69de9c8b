"""NumPy helpers that run on executors. Coordinate arrays have one row per axis."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd


def to_coordinate_array(pdf: pd.DataFrame, axes: Sequence[str]) -> np.ndarray:
    """Stack the coordinate columns into an array of shape (n_axes, n_points)."""
    return np.stack([pdf[axis].to_numpy(dtype=np.float64) for axis in axes])


def lengths(differences: np.ndarray | Sequence[np.ndarray]) -> np.ndarray:
    """Compute Euclidean norms along the first dimension. Results are bit-identical to ``geometry.distance``."""
    sum_squares = differences[0] * differences[0]
    for component in differences[1:]:
        sum_squares += component * component
    return np.sqrt(sum_squares, out=sum_squares)


def rebatch(batches: Iterable[pd.DataFrame], n_rows: int) -> Iterator[pd.DataFrame]:
    """Concatenate a task's Arrow batches into chunks of about ``n_rows`` rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= n_rows:
            yield pd.concat(buffer, ignore_index=True)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pd.concat(buffer, ignore_index=True)

"""Fixed-radius neighbor search over the points of one tile, run within a single task."""

import math
from collections.abc import Iterator

import numpy as np

from outskirts.functions.arrays import lengths
from outskirts.functions.geometry import BOUNDARY_TOLERANCE

PROBES_PER_BLOCK = 1_024
MAX_THIN_STRIPS = 128


class StripIndex:
    """Spatial index of 2D points, bucketed into horizontal strips and sorted by x within each strip.

    A radius query scans a few index ranges. Points and probes (query points) are arrays of shape (2, n).
    Strips are half a radius high, or thinner if the points are so dense that a strip would contain far
    more than sqrt(n) of them.
    """

    def __init__(self, points: np.ndarray, radius: float):
        self._radius = radius
        self._slack = BOUNDARY_TOLERANCE + radius * 1e-12
        y = np.sort(points[1]) if points.size else np.zeros(1)
        iqr = y[3 * len(y) // 4] - y[len(y) // 4]
        min_height = (y[-1] - y[0]) / MAX_THIN_STRIPS
        self._height = (
            min(radius / 2, max(4 * iqr / math.sqrt(len(y)), min_height)) + self._slack
        )
        self._reach = math.ceil((radius + self._slack) / self._height)
        self._lowest, self._highest = np.floor(y[[0, -1]] / self._height)
        keys = self._keys_of(points)
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._points = points.take(self._order, axis=1)

    def weight_within(self, probes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the total weight of the points within the radius of each probe.

        The interior of each range is guaranteed to be within the radius and is totaled from prefix sums.
        Distances are computed only for points near the ends of the range.
        """
        weights = weights[self._order]
        prefix_sums = np.concatenate([[0], np.cumsum(weights)])
        totals = np.zeros(probes.shape[1], dtype=np.int64)
        for probe_batch, (
            outer_start,
            inner_start,
            inner_end,
            outer_end,
        ) in self._ranges(probes):
            totals[probe_batch] = (
                prefix_sums[inner_end] - prefix_sums[inner_start]
            ).sum(axis=0)
            for starts, ends in ((outer_start, inner_start), (inner_end, outer_end)):
                probe_idx, point_idx = self._measure(probes, probe_batch, starts, ends)
                np.add.at(totals, probe_idx, weights[point_idx])
        return totals

    def pairs(self, probes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe indexes, point indexes) for all pairs within the radius."""
        for probe_batch, (outer_start, _, _, outer_end) in self._ranges(probes):
            probe_idx, point_idx = self._measure(
                probes, probe_batch, outer_start, outer_end
            )
            yield probe_idx, self._order[point_idx]

    def _keys_of(self, points: np.ndarray) -> np.ndarray:
        # Complex numbers sort by real part, then imaginary part, which gives a composite (strip, x) sort key.
        return np.floor(points[1] / self._height) + 1j * points[0]

    def _ranges(
        self, probes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield batches of probe indexes with their range bounds per strip and probe.

        The bounds are outer start, inner start, inner end and outer end. The outer range covers all
        candidates; points in the inner range are guaranteed to be within the radius.
        """
        order = np.argsort(self._keys_of(probes))
        strip_offsets = np.arange(
            min(2 * self._reach, self._highest - self._lowest) + 1
        )[:, None]
        for start in range(0, len(order), PROBES_PER_BLOCK):
            probe_batch = order[start : start + PROBES_PER_BLOCK]
            x, y = probes[0][probe_batch], probes[1][probe_batch]
            strips = (
                np.maximum(np.floor(y / self._height) - self._reach, self._lowest)
                + strip_offsets
            )
            dist_to_center = np.abs((strips + 0.5) * self._height - y)
            outer = _half_chord(
                self._radius + self._slack,
                np.maximum(dist_to_center - self._height / 2, 0),
            )
            inner = _half_chord(
                max(self._radius - self._slack, 0), dist_to_center + self._height / 2
            )
            boundary_keys = [
                strips + 1j * (x + offset) for offset in (-outer, -inner, inner, outer)
            ]
            yield probe_batch, [
                np.searchsorted(self._keys, key) for key in boundary_keys
            ]

    def _measure(
        self,
        probes: np.ndarray,
        probe_batch: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter the candidate ranges by exact distance and return the matching probe and sorted-point indexes."""
        sizes = (ends - starts).ravel()
        probe_idx = np.repeat(np.tile(probe_batch, len(starts)), sizes)
        point_idx = np.arange(len(probe_idx)) + np.repeat(
            ends.ravel() - np.cumsum(sizes), sizes
        )
        is_near = (
            lengths(
                [
                    probes[axis][probe_idx] - self._points[axis][point_idx]
                    for axis in (0, 1)
                ]
            )
            <= self._radius
        )
        return probe_idx[is_near], point_idx[is_near]


def _half_chord(radius: float, height: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(radius * radius - height * height, 0))

"""Bit-sliced Hamming distance computation for 64-bit fingerprints, 64 comparisons at a time.

Each block of 64 fingerprints is transposed into 64 words, one per bit plane, so that each fingerprint occupies
one lane of those words. The 64 distances to a probe accumulate in the same lanes of a few counter words.
"""

import numpy as np

from outskirts.llm.batches import slice_by_size, segment_positions
from outskirts.operators.components import union_edges

LANES = 64
ALL_LANES = np.uint64(2**LANES - 1)

# Target number of probe-block comparisons per vectorized batch.
BATCH = 2**15

# Number of bit planes processed between checks for blocks that can be pruned.
STRIDE = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to an array indexed by (plane, block). Lane i holds that plane's bit of the block's i-th fingerprint."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def find_hamming_components(
    fingerprints: np.ndarray, low: np.ndarray, high: np.ndarray, radius: int
) -> np.ndarray:
    """Label each fingerprint with the lowest index in its connected component.

    Fingerprint i is linked to every fingerprint in ``low[i]:high[i]`` within Hamming distance ``radius``.
    Lanes known to be in the probe's component are skipped, which keeps dense clusters cheap.
    """
    planes = to_bit_planes(fingerprints)
    roots = np.arange(len(fingerprints))
    probes = np.flatnonzero(low < high)
    n_blocks = (high[probes] - 1) // LANES - low[probes] // LANES + 1
    for batch in slice_by_size(n_blocks, BATCH):
        probe = np.repeat(probes[batch], n_blocks[batch])
        block = low[probe] // LANES + segment_positions(n_blocks[batch])
        lanes = _lane_mask_from(low[probe] - LANES * block) & ~_lane_mask_from(
            high[probe] - LANES * block
        )
        dominant_root, dominant_lanes = _dominant_components(roots)
        lanes &= ~(dominant_lanes[block] * (dominant_root[block] == roots[probe]))
        matches, lanes = match_within_radius(
            planes, fingerprints[probe], block, lanes, radius
        )
        match_idx, lane = np.divmod(
            np.flatnonzero(np.unpackbits(lanes.view(np.uint8), bitorder="little")),
            LANES,
        )
        roots = union_edges(
            roots, probe[matches[match_idx]], LANES * block[matches[match_idx]] + lane
        )
    return roots


def _dominant_components(roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's minimum root and a mask of the lanes sharing it. In dense clusters, most lanes soon do."""
    roots_by_block = np.pad(roots, (0, -len(roots) % LANES), "edge").reshape(-1, LANES)
    min_roots = roots_by_block.min(axis=1)
    return min_roots, np.packbits(
        roots_by_block == min_roots[:, None], bitorder="little"
    ).view(np.uint64)


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return ALL_LANES << np.clip(first_lane, 0, LANES).astype(np.uint64)


def match_within_radius(
    planes: np.ndarray,
    probe: np.ndarray,
    block: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of comparisons with an active lane within ``radius``, and masks of the matching lanes."""
    n_bits = max(1, radius.bit_length())
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    bias = 2**n_bits - 1 - radius
    counter_bits = [
        np.full(len(probe), ALL_LANES if bias >> i & 1 else 0, np.uint64)
        for i in range(n_bits)
    ]
    candidates = np.arange(len(probe))
    for start_plane in range(0, len(planes), STRIDE):
        pending = np.flatnonzero(active_lanes)
        candidates, probe, block, active_lanes = (
            candidates[pending],
            probe[pending],
            block[pending],
            active_lanes[pending],
        )
        counter_bits = [counter_bit[pending] for counter_bit in counter_bits]
        if not len(candidates):
            break
        for plane in range(start_plane, start_plane + STRIDE, 2):
            diff_a, diff_b = (
                planes[bit][block] ^ -(probe >> bit & 1) for bit in (plane, plane + 1)
            )
            # A carry-save adder consumes two planes at once; only its carry propagates to the higher counter bits.
            half_sum = counter_bits[0] ^ diff_a
            counter_bits[0], carry = (
                half_sum ^ diff_b,
                counter_bits[0] & diff_a | half_sum & diff_b,
            )
            for i in range(1, n_bits):
                counter_bits[i], carry = (
                    counter_bits[i] ^ carry,
                    counter_bits[i] & carry,
                )
            active_lanes = active_lanes & ~carry
    return candidates[active_lanes != 0], active_lanes[active_lanes != 0]

"""Bit-sliced Hamming distance comparison, run on executors. Each machine word holds the same bit of 64 fingerprints."""

from __future__ import annotations

import numpy as np

from tickloom.llm.characters import slice_by_budget

LANES = 64
_ALL_LANES_MASK = np.uint64(2**64 - 1)
_COMPARISON_BATCH_SIZE = 1 << 14


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes: lane i of `planes[bit, block]` is that bit of fingerprint `64 * block + i`."""
    padded = np.concatenate(
        [fingerprints, np.zeros(-len(fingerprints) % LANES, np.uint64)]
    )
    bits = np.ascontiguousarray(_unpack_bits(padded).T)
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


def find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of its block. Return the matching probe indices and their lane masks.

    The 64 distance counters are also bit-sliced. They are initialised to overflow once the distance exceeds `radius`,
    which clears the lane. A comparison exits early when no lanes remain, which takes only a few planes for unrelated
    fingerprints.
    """
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counters = [
        np.full(
            len(probes), _ALL_LANES_MASK if initial_count >> digit & 1 else 0, np.uint64
        )
        for digit in range(counter_bits)
    ]
    probe_indices = np.arange(len(probes))
    for bit in range(0, 64, 2):
        first_diff, second_diff = (
            planes[plane].take(blocks) ^ -(probes >> plane & 1)
            for plane in (bit, bit + 1)
        )
        # A carry-save adder sums two planes at once, so only its carry propagates to the higher digits.
        partial_sum = first_diff ^ second_diff
        counters[0], carry = (
            counters[0] ^ partial_sum,
            first_diff & second_diff | counters[0] & partial_sum,
        )
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if not lane_masks.all():
            active = np.flatnonzero(lane_masks)
            probe_indices, probes, blocks, lane_masks, *counters = (
                values.take(active)
                for values in (probe_indices, probes, blocks, lane_masks, *counters)
            )
            if not len(active):
                break
    return probe_indices, lane_masks


def cluster_within_buckets(
    buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest row index in each row's connected component. Rows must be sorted by bucket.

    Two rows are linked if they share a bucket and their Hamming distance is at most `radius`. Matches are merged into
    a union-find forest batch by batch, so a bucket's full set of pairs is never materialized.
    """
    rows = np.arange(len(buckets))
    planes = to_bit_planes(fingerprints)
    roots = rows.copy()
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    first_blocks = (rows + 1) // LANES
    n_blocks = np.where(
        bucket_ends > rows + 1, (bucket_ends - 1) // LANES - first_blocks + 1, 0
    )
    for batch in slice_by_budget(n_blocks, _COMPARISON_BATCH_SIZE):
        probes = np.repeat(rows[batch], n_blocks[batch])
        blocks = (
            first_blocks[probes]
            + np.arange(len(probes))
            - np.searchsorted(probes, probes)
        )
        skipped_low = np.maximum(probes + 1 - blocks * LANES, 0).astype(np.uint64)
        skipped_high = np.maximum((blocks + 1) * LANES - bucket_ends[probes], 0).astype(
            np.uint64
        )
        candidate_masks = (
            _ALL_LANES_MASK << skipped_low & _ALL_LANES_MASK >> skipped_high
        )
        matches, lane_masks = find_lanes_within_radius(
            planes, fingerprints[probes], blocks, candidate_masks, radius
        )
        match_indices, lanes = np.nonzero(_unpack_bits(lane_masks))
        _union_pairs(
            roots,
            probes[matches][match_indices],
            blocks[matches][match_indices] * LANES + lanes,
        )
    return roots


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair of rows in place, compressing paths so that every row points to the lowest index in its set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents

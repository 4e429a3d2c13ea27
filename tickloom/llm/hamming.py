"""SimHash fingerprints of sliding windows, and an exact search for those near a fixed set, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from tickloom.llm.characters import slice_by_budget
from tickloom.llm.ragged import sizes_to_bounds, concat_ranges

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
# The counters of this many windows fit in a processor's cache.
_SEGMENT_SIZE = 2048
_LOOKUP_BATCH_SIZE = 1 << 17


def window_fingerprints(hashes: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    """For each size, the SimHash of every run of that many hashes: the bits that are set in over half of them."""
    results = [np.empty(max(len(hashes) - size + 1, 0), np.uint64) for size in sizes]
    longest = max(sizes)
    counter = np.min_scalar_type(longest)
    step = max(_SEGMENT_SIZE, longest)
    for start in range(0, len(hashes), step):
        stretch = np.concatenate(
            [np.zeros(1, np.uint64), hashes[start : start + step + longest]]
        )
        # Several counters share a machine word. Their overflows cancel in the difference of two running sums.
        bits = (
            np.unpackbits(stretch.view(np.uint8))
            .astype(counter, copy=False)
            .reshape(-1, 64)
        )
        sums = np.cumsum(bits.view(np.uint64), axis=0)
        for size, result in zip(sizes, results):
            windows = result[start : start + step]
            counts = (sums[size : size + len(windows)] - sums[: len(windows)]).view(
                counter
            )
            windows[:] = np.packbits(counts > size // 2).view(np.uint64)
    return results


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four 16-bit blocks.

    The radius is shared among the blocks so that two fingerprints within it must be within its share in at least
    one block. A search looks up every value that near in each block, so it misses none.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        values = np.arange(_BLOCK_VALUES)
        for block in range(min(_BLOCKS, radius + 1)):
            flips = values[np.bitwise_count(values) <= (radius - block) // _BLOCKS]
            keys = _block(fingerprints, block)
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            self._tables.append(
                (
                    flips,
                    counts > 0,
                    sizes_to_bounds(counts).astype(np.int32),
                    np.argsort(keys),
                )
            )

    def search(self, probes: np.ndarray) -> Iterator[tuple[int, int]]:
        """The positions (in `probes`, in the index) of all pairs within the radius, once per block that has them."""
        for block, (flips, occupied, bounds, entries) in enumerate(self._tables):
            for some in slice_by_budget(
                np.full(len(probes), len(flips)), _LOOKUP_BATCH_SIZE
            ):
                keys = (_block(probes[some], block)[:, None] ^ flips).ravel()
                hits = np.flatnonzero(occupied.take(keys))
                firsts = bounds[keys[hits]]
                stops = bounds[keys[hits] + 1]
                probe = (some.start + hits // len(flips)).repeat(stops - firsts)
                entry = entries[concat_ranges(firsts, stops - firsts)]
                near = (
                    np.bitwise_count(probes[probe] ^ self._fingerprints[entry])
                    <= self._radius
                )
                yield from zip(probe[near].tolist(), entry[near].tolist())


def _block(fingerprints: np.ndarray, block: int) -> np.ndarray:
    return fingerprints.view(np.uint16)[block::_BLOCKS].astype(np.intp)

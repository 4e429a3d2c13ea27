"""Vectorised traversal of shallow trees, using a row bitmap for each node.

A node's bitmap is its parent's bitmap filtered by one split test, so bitwise operations route eight rows per byte. A
row's path has one bit per level: 1 where it went right, and 0 where it went left or had already reached a leaf.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tickloom.models.kernels.trees import MAX_PAIRS, TreeEnsemble

# The bitmaps for one level of a group of trees should fit in the CPU cache.
_MAX_LEVEL_BITS = 4_000_000


def compute_paths(is_above: np.ndarray, tests: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the decision path of each row in each tree.

    `is_above` holds a packed row bitmap for each split test. `tests` holds, for each tree, the test index at each
    position of a perfect binary tree, in level order. Positions at or below a leaf must use a test that no row passes.
    """
    (n_trees, n_positions), n_bytes = tests.shape, is_above.shape[1]
    paths = np.zeros((n_trees, n_rows), np.min_scalar_type(n_positions))
    node_masks = np.full((1, n_trees, n_bytes), 255, np.uint8)
    for depth in range(n_positions.bit_length()):
        right_masks = is_above.take(
            tests[:, 2**depth - 1 : 2 ** (depth + 1) - 1].T, axis=0
        )
        right_masks &= node_masks
        paths += paths
        paths += np.unpackbits(np.bitwise_or.reduce(right_masks), axis=1, count=n_rows)
        if 2 ** (depth + 1) < n_positions:
            parent_masks = node_masks
            node_masks = np.empty((2 * len(right_masks), n_trees, n_bytes), np.uint8)
            np.bitwise_xor(parent_masks, right_masks, out=node_masks[::2])
            node_masks[1::2] = right_masks
    return paths


def get_child_paths(paths: np.ndarray) -> np.ndarray:
    """Return the left and right child paths of each path."""
    return (2 * paths[:, None] + (0, 1)).ravel()


class PerfectTrees(NamedTuple):
    """Trees padded to a uniform depth, whose `tests` index into the distinct (feature, threshold) pairs.

    The size doubles with each level, so this layout is meant for shallow trees that score many rows.
    """

    feature: np.ndarray
    threshold: np.ndarray
    tests: np.ndarray
    up_share: np.ndarray

    @classmethod
    def of(cls, trees: TreeEnsemble) -> PerfectTrees:
        """Build perfect trees from an ensemble by replicating each leaf at all positions below it."""
        splits, split_idx = np.unique(
            np.column_stack([trees.feature, trees.threshold]),
            axis=0,
            return_inverse=True,
        )
        levels = [trees.bounds[:-1, None]]
        while (child_offset := trees.to_child[levels[-1]]).any():
            left = levels[-1] + child_offset
            levels.append(
                np.stack([left, left + (child_offset > 0)], axis=2).reshape(
                    len(left), -1
                )
            )
        tests = split_idx[np.hstack(levels)[:, : -levels[-1].shape[1]]].astype(
            np.min_scalar_type(len(splits))
        )
        return cls(
            splits[:, 0].astype(int), splits[:, 1], tests, trees.up_share[levels[-1]]
        )

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row, exactly matching `TreeEnsemble.probability`."""
        (n_trees, n_leaves), n_rows, columns = (
            self.up_share.shape,
            len(inputs),
            np.ascontiguousarray(inputs.T),
        )
        is_above = np.array(
            [
                np.packbits(columns[idx] > value)
                for idx, value in zip(self.feature, self.threshold)
            ]
        )
        groups = np.array_split(
            self.tests, min(n_trees, 1 + n_trees * n_leaves * n_rows // _MAX_LEVEL_BITS)
        )
        paths = np.concatenate(
            [compute_paths(is_above, tests, n_rows) for tests in groups]
        )
        leaf_offsets = n_leaves * np.arange(n_trees)
        chunks = np.array_split(paths.T, 1 + paths.size // MAX_PAIRS)
        leaf_indices = (np.add(chunk, leaf_offsets, order="C") for chunk in chunks)
        return np.concatenate(
            [self.up_share.take(indices).mean(axis=1) for indices in leaf_indices]
        )

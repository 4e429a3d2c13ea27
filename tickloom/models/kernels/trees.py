"""A histogram-based random forest for a single symbol's rows. Trees are grown together, level by level."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

N_BINS = 32

# Trees are grown and traversed in batches of about this many (tree, row) pairs, so the arrays fit in the CPU cache.
MAX_PAIRS = 20_000


class TreeEnsemble(NamedTuple):
    """Trees stored as flat node arrays. Tree i occupies `bounds[i]:bounds[i + 1]`, root first.

    `to_child` is the offset to a node's left child; rows above the threshold go to the right child, which follows it.
    Leaves have offset 0 and an infinite threshold. `n_rows` is the number of bootstrap samples that reached a node,
    and `up_share` is the fraction of them in class 1.
    """

    bounds: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    to_child: np.ndarray
    n_rows: np.ndarray
    up_share: np.ndarray

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        """Return the class 1 fraction of each row's leaf, averaged over the trees."""
        n_chunks = math.ceil(len(inputs) * len(self.bounds) / MAX_PAIRS)
        feature = self.feature.astype(np.intp)
        left_child = self.to_child + np.arange(len(self.to_child))
        depth, level = 0, self.bounds[:-1]
        while len(level := left_child[level[self.to_child[level] > 0]]):
            depth, level = depth + 1, np.append(level, level + 1)

        def predict_per_tree(chunk: np.ndarray) -> np.ndarray:
            node = self.bounds[None, :-1]
            row_start = np.arange(len(chunk))[:, None] * chunk.shape[1]
            for _ in range(max(depth, 1)):
                node = left_child.take(node) + (
                    chunk.take(row_start + feature.take(node))
                    > self.threshold.take(node)
                )
            return self.up_share.take(node)

        return np.concatenate(
            [
                predict_per_tree(chunk).mean(axis=1)
                for chunk in np.array_split(inputs, n_chunks or 1)
            ]
        )

    def cut_at(self, max_depth: int) -> TreeEnsemble:
        """Truncate the trees to `max_depth`. Nodes are stored in level order, so child offsets remain valid."""
        (keep_mask, is_internal), level = (
            np.zeros((2, len(self.to_child)), bool),
            self.bounds[:-1],
        )
        for _ in range(max_depth):
            keep_mask[level], level = True, level[self.to_child[level] > 0]
            is_internal[level], left = True, level + self.to_child[level]
            level = np.append(left, left + 1)
        keep_mask[level] = True
        splits = (
            self.feature * is_internal,
            np.where(is_internal, self.threshold, np.inf),
            self.to_child * is_internal,
        )
        node_arrays = (
            values[keep_mask] for values in (*splits, self.n_rows, self.up_share)
        )
        return TreeEnsemble(
            np.append(0, np.cumsum(keep_mask))[self.bounds], *node_arrays
        )

    def summed_shares(self, n_features: int) -> np.ndarray:
        """Return each feature's Gini importance, normalised per tree and summed over the trees."""
        node = np.flatnonzero(self.to_child)
        left = node + self.to_child[node]
        tree = np.searchsorted(self.bounds, node, "right")
        prob_diff = self.up_share[left] - self.up_share[left + 1]
        gain = (
            prob_diff
            * prob_diff
            * self.n_rows[left]
            * self.n_rows[left + 1]
            / self.n_rows[node]
        )
        normalized_gain = gain / np.where(gain > 0, np.bincount(tree, gain)[tree], 1)
        return np.bincount(self.feature[node], normalized_gain, n_features).astype(
            float
        )


def encode_binned_features(train: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Bin each feature value and encode it as `2 * bin + label`."""
    bins = np.column_stack(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, train.T)
        ]
    )
    return 2 * bins + train[:, -1:].astype(int)


def build_forest(
    train: np.ndarray, n_trees: int, max_depth: int | None, seed: int
) -> TreeEnsemble:
    """Fit a random forest on `train`, whose last column is the label."""
    edges = np.quantile(train[:, :-1], np.arange(1, N_BINS) / N_BINS, axis=0).T
    codes = encode_binned_features(train, edges)
    rng = np.random.default_rng(seed)
    group_size = max(1, MAX_PAIRS // len(train))
    groups = [
        _build_trees(codes, edges, min(group_size, n_trees - i), max_depth, rng)
        for i in range(0, n_trees, group_size)
    ]
    sizes, *node_arrays = map(np.concatenate, zip(*groups))
    return TreeEnsemble(np.append(0, np.cumsum(sizes)), *node_arrays)


def _build_trees(
    codes: np.ndarray,
    edges: np.ndarray,
    n_trees: int,
    max_depth: int | None,
    rng: np.random.Generator,
) -> list:
    """Grow trees on bootstrap samples and return their sizes and node arrays. Each code is `2 * bin + label`."""
    n_rows, n_features = codes.shape
    sample_idx = (
        rng.integers(n_rows, size=(n_trees, n_rows))
        + n_rows * np.arange(n_trees)[:, None]
    )
    sample_counts = np.bincount(sample_idx.ravel(), minlength=sample_idx.size).reshape(
        sample_idx.shape
    )
    node, row = np.nonzero(sample_counts)
    row_start, weights = row * n_features, sample_counts[node, row].astype(float)

    tree, levels = np.arange(n_trees), []
    while n_nodes := len(tree):
        node_ids = np.arange(n_nodes)
        node_counts = np.bincount(node, weights)
        stats = (
            node_counts,
            np.bincount(node, weights * (codes.take(row_start) & 1)) / node_counts,
        )
        if len(levels) == max_depth:
            levels.append(
                (
                    tree,
                    np.zeros_like(node_ids),
                    np.full(n_nodes, np.inf),
                    np.zeros_like(node_ids),
                    *stats,
                )
            )
            break

        candidates = rng.random((n_features, n_nodes)).argsort(axis=0)[
            : math.isqrt(n_features)
        ]
        hist_indices = (
            codes.take(row_start + candidate[node]) * n_nodes + node
            for candidate in candidates
        )
        counts = np.array(
            [np.bincount(idx, weights, 2 * N_BINS * n_nodes) for idx in hist_indices],
            np.float32,
        )
        is_split, best_candidate, last_bin = find_best_splits(
            counts.reshape(len(candidates), N_BINS, 2, n_nodes)
        )
        feature = candidates[best_candidate, node_ids]
        left_child = 2 * (np.cumsum(is_split) - 1)
        to_child = np.where(is_split, n_nodes - node_ids + left_child, 0)
        levels.append(
            (
                tree,
                feature,
                np.where(is_split, edges[feature, last_bin], np.inf),
                to_child,
                *stats,
            )
        )

        active = np.flatnonzero(is_split[node])
        node, row_start, weights = node[active], row_start[active], weights[active]
        node = left_child[node] + (
            codes.take(row_start + feature[node]) >> 1 > last_bin[node]
        )
        tree = tree[is_split].repeat(2)
    return _group_nodes_by_tree(*map(np.concatenate, zip(*levels)))


def _group_nodes_by_tree(
    tree: np.ndarray, *node_arrays: np.ndarray
) -> list[np.ndarray]:
    order = np.argsort(tree, kind="stable")
    feature, threshold, to_child, *stats = (values[order] for values in node_arrays)
    return [
        np.bincount(tree),
        feature,
        threshold,
        np.argsort(order)[order + to_child] - np.arange(len(tree)),
        *stats,
    ]


def find_best_splits(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, for each node, whether it splits, the best candidate's index and the last bin of the left child.

    `counts` is indexed by candidate feature, bin, class and node.
    """
    cum_counts = (
        np.tri(N_BINS, dtype=counts.dtype) @ counts.reshape(len(counts), N_BINS, -1)
    ).reshape(counts.shape)
    (left_neg, left_pos), (n_neg, n_pos) = (
        np.moveaxis(part, 2, 0) for part in (cum_counts[:, :-1], cum_counts[:, -1:])
    )
    n_left = left_neg + left_pos
    # For two classes, this equals the Gini impurity decrease up to a factor that is constant within a node.
    gain = (left_pos * n_neg - left_neg * n_pos) ** 2 / np.maximum(
        n_left * (n_neg + n_pos - n_left), 1
    )
    node_gains = gain.reshape(-1, counts.shape[-1])
    return node_gains.max(axis=0) > 0, *np.divmod(node_gains.argmax(axis=0), N_BINS - 1)

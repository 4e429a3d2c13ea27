"""A distributed random forest for large datasets, trained with one Spark job per level across all trees.

Rows are cached as one byte per feature. Each task builds histograms of its shards by node, candidate feature, bin and
label. The histograms are shuffled by tree and summed, and only the selected splits are collected to the driver. Unlike
Spark ML, which stores a weight and a node for every row in every tree, memory use does not grow with the tree count.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tickloom.folders import while_cached
from tickloom.models.base import add_score_columns
from tickloom.models.kernels.paths import PerfectTrees, get_child_paths, compute_paths
from tickloom.models.kernels.trees import N_BINS, TreeEnsemble, find_best_splits
from tickloom.models.shards import (
    Shards,
    apply_matrix_udf,
    sharded_with_sum,
    shuffle_into_shards,
)

# The split decision for a node. `sides` holds its row counts by child and label.
_NODE = np.dtype(
    [("splits", "?"), ("feature", "i4"), ("last_bin", "u1"), ("sides", "i8", (2, 2))]
)

# Shards are processed in blocks of at most this many rows, so the arrays fit in the CPU cache.
_BLOCK_ROWS = 28_000

# Each task pre-aggregates several shards' histograms before the shuffle, for as many trees at a time as fit this limit.
_MAX_SHARDS_PER_TASK = 8
_MAX_HELD_COUNTS = 10_000_000


@dataclass(frozen=True)
class ForestModel:
    """A single random forest shared by all symbols."""

    features: list[str]
    trees: TreeEnsemble

    def score(self, df: DataFrame) -> DataFrame:
        """Add `probability` and `prediction` columns, computed on Arrow batches."""
        return add_score_columns(
            df,
            self.features,
            apply_matrix_udf(PerfectTrees.of(self.trees).probability, self.features),
        )

    def cut_at(self, max_depth: int) -> ForestModel:
        """Truncate the forest to `max_depth`, equivalent to refitting at that depth with the same data and seed."""
        return ForestModel(self.features, self.trees.cut_at(max_depth))

    def importances(self) -> dict[str, float]:
        """Return each feature's normalised Gini importance, averaged over the trees with at least one split."""
        totals = self.trees.summed_shares(len(self.features))
        return dict(
            zip(self.features, (totals / (totals.sum() or 1)).tolist(), strict=True)
        )


def fit_large_forest(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    n_shards: int,
    n_trees: int,
    max_depth: int,
    seed: int,
) -> ForestModel:
    """Fit each tree on a bootstrap sample of all rows. Rows are sharded by content, so a seeded fit is deterministic."""
    shuffled_df = shuffle_into_shards(df, [*features, label], n_shards)
    with ExitStack() as stack:
        with sharded_with_sum(
            shuffled_df, n_shards, partial(_compute_weighted_quantiles, len(features))
        ) as (shards, quantiles):
            edges = _compute_bin_edges(quantiles)
            encoded_df = stack.enter_context(
                while_cached(_encode_shards(shards, edges))
            )
            encoded_df.count()
        tree_levels = [[] for _ in range(n_trees)]
        for _ in range(max_depth):
            active_trees = {
                tree: levels
                for tree, levels in enumerate(tree_levels)
                if not levels or levels[-1]["splits"].any()
            }
            if not active_trees:
                break
            for tree, nodes in _build_next_level(
                encoded_df, active_trees, len(features), seed
            ).collect():
                tree_levels[tree].append(np.frombuffer(nodes, _NODE))
    sizes, *node_arrays = map(
        np.concatenate,
        zip(*(_flatten_tree_levels(levels, edges) for levels in tree_levels)),
    )
    return ForestModel(
        list(features), TreeEnsemble(np.append(0, np.cumsum(sizes)), *node_arrays)
    )


def _compute_weighted_quantiles(
    n_features: int, blocks: Iterable[np.ndarray]
) -> np.ndarray:
    """Return a shard's row count, followed by each feature's quantiles multiplied by that count."""
    if not (blocks := list(blocks)):
        return np.zeros(1 + n_features * (N_BINS - 1))
    columns = np.hstack([np.ascontiguousarray(block.T[:-1]) for block in blocks])
    columns.sort()
    n_rows = columns.shape[1]
    return n_rows * np.append(1, columns[:, np.arange(1, N_BINS) * n_rows // N_BINS])


def _compute_bin_edges(totals: np.ndarray) -> np.ndarray:
    """Estimate each feature's bin edges from `_compute_weighted_quantiles` summed over well-shuffled shards."""
    edges = (totals[1:] / totals[0]).reshape(-1, N_BINS - 1)
    # Rounding error must not push an edge below a value on which all shards agree.
    return edges * (1 + 1e-12 * np.sign(edges))


def _encode_shards(shards: Shards, edges: np.ndarray) -> DataFrame:
    """Return one row per shard, holding its encoded features in column-major order.

    Shards are distributed evenly over full waves of tasks. Counts are integers, so partitioning does not affect sums.
    """

    def encode(blocks: list[np.ndarray]) -> bytes:
        return np.hstack([_encode_block(block, edges) for block in blocks]).tobytes()

    encoded_df = shards.encoded(encode)
    n_cores = shards.packed.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * math.ceil(shards.count / (n_cores * _MAX_SHARDS_PER_TASK))
    if n_tasks >= shards.count:
        return encoded_df
    return (
        encoded_df.withColumn("task", spark_partition_id() % n_tasks)
        .repartitionById(n_tasks, "task")
        .drop("task")
    )


def _encode_block(block: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Column-major `encode_binned_features`. Comparing a column with every edge is faster than a search per value."""
    *columns, labels = np.ascontiguousarray(block.T)
    bins = [
        (col > col_edges[:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)
        for col, col_edges in zip(columns, edges)
    ]
    return 2 * np.array(bins) + labels.astype(np.uint8)


def _build_next_level(
    encoded_df: DataFrame,
    active_trees: dict[int, list[np.ndarray]],
    n_features: int,
    seed: int,
) -> DataFrame:
    """Compute the next level of nodes for each tree that is still growing."""
    rules = {
        tree: list(map(_get_split_rules, levels))
        for tree, levels in active_trees.items()
    }

    def sample_features(tree: int) -> np.ndarray:
        levels = rules[tree]
        n_nodes = 2 * np.count_nonzero(levels[-1][:, 0]) if levels else 1
        sort_keys = np.random.default_rng([seed % 2**64, tree, len(levels)]).random(
            (n_nodes, n_features)
        )
        return sort_keys.argsort(axis=1)[:, : math.isqrt(n_features)]

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = (value.as_buffer() for batch in batches for value in batch.column(0))
        shards = [
            np.frombuffer(buffer, np.uint8).reshape(n_features, -1)
            for buffer in buffers
        ]
        for trees in tree_groups:
            candidates, totals = {tree: sample_features(tree) for tree in trees}, {}
            for codes in shards:
                for tree, counts in _iter_tree_histograms(
                    codes, rules, candidates, seed
                ):
                    totals[tree] = totals.get(tree, 0) + counts
            yield from (
                pa.record_batch({"tree": [tree], "counts": [totals[tree].tobytes()]})
                for tree in totals
            )

    def reduce_to_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for tree, value in zip(batch["tree"].to_pylist(), batch["counts"]):
                totals[tree] = totals.get(tree, 0.0) + np.frombuffer(
                    value.as_buffer(), np.int32
                )
        for tree, counts in totals.items():
            yield pa.record_batch(
                {
                    "tree": [tree],
                    "nodes": [_select_splits(counts, sample_features(tree)).tobytes()],
                }
            )

    counts_per_tree = (
        2 ** max(map(len, rules.values())) * math.isqrt(n_features) * 2 * N_BINS
    )
    group_size = max(1, _MAX_HELD_COUNTS // counts_per_tree)
    tree_groups = [
        list(rules)[start : start + group_size]
        for start in range(0, len(rules), group_size)
    ]
    n_tasks = min(len(rules), encoded_df.sparkSession.sparkContext.defaultParallelism)
    histograms_df = encoded_df.mapInArrow(
        build_histograms, "tree bigint, counts binary"
    )
    return histograms_df.repartition(n_tasks, "tree").mapInArrow(
        reduce_to_splits, "tree bigint, nodes binary"
    )


def _get_split_rules(nodes: np.ndarray) -> np.ndarray:
    return np.column_stack([nodes["splits"], nodes["feature"], nodes["last_bin"]])


def _iter_tree_histograms(
    codes: np.ndarray,
    rules: dict[int, list[np.ndarray]],
    candidates: dict[int, np.ndarray],
    seed: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree with its `_compute_histograms` result, once per block of a shard.

    Rows are sampled with a Poisson bootstrap. Tree t reads a shared sequence of draws starting at offset t, so a row's
    draws are independent across trees.
    """
    draws = np.random.default_rng([seed % 2**64, zlib.crc32(codes)]).poisson(
        1, codes.shape[1] + max(candidates)
    )
    sample_idx, start = np.flatnonzero(draws), 0
    weights = draws[sample_idx].astype(float)
    routings = {tree: _TreeRouting.of(rules[tree]) for tree in candidates}
    for chunk in np.array_split(codes, math.ceil(codes.shape[1] / _BLOCK_ROWS), axis=1):
        block = _EncodedBlock.of(chunk)
        for tree, routing in routings.items():
            span = slice(
                *sample_idx.searchsorted([start + tree, start + tree + chunk.shape[1]])
            )
            yield tree, _compute_histograms(
                block,
                sample_idx[span] - (start + tree),
                routing,
                candidates[tree],
                weights[span],
            )
        start += chunk.shape[1]


class _EncodedBlock(NamedTuple):
    """Column-major codes, plus a packed bitmap for each feature and bin that marks the rows above that bin."""

    codes: np.ndarray
    is_above: np.ndarray

    @classmethod
    def of(cls, codes: _EncodedBlock | Sequence[np.ndarray]) -> _EncodedBlock:
        if isinstance(codes, cls):
            return codes
        max_codes = np.arange(1, 2 * N_BINS, 2, np.uint8)[:, None]
        return cls(
            np.ascontiguousarray(codes),
            np.vstack([np.packbits(col > max_codes, axis=1) for col in codes]),
        )


class _TreeRouting(NamedTuple):
    """A tree's split tests in the format `compute_paths` expects, and the paths to the nodes of its next level."""

    tests: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, rules: _TreeRouting | Sequence) -> _TreeRouting:
        """Build the routing from per-level split rules, which hold each node's split flag, feature and last left bin."""
        if isinstance(rules, cls):
            return rules
        # Default to a test that no row passes: nothing lies above the last bin.
        tests = np.full((1, 2 ** len(rules) - 1), N_BINS - 1)
        frontier_paths = np.zeros(1, int)
        for depth, level in enumerate(rules):
            is_split, feature, last_bin = np.transpose(level)
            internal = np.flatnonzero(is_split)
            tests[0, 2**depth - 1 + frontier_paths[internal]] = (
                feature[internal] * N_BINS + last_bin[internal]
            )
            frontier_paths = get_child_paths(frontier_paths[internal])
        return cls(tests, frontier_paths)


def _compute_histograms(
    block: _EncodedBlock | Sequence[np.ndarray],
    sample_idx: np.ndarray,
    rules: _TreeRouting | Sequence,
    candidates: np.ndarray,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Route the sampled rows through a tree, and count them by destination node, candidate feature and code."""
    (codes, is_above), (tests, frontier_paths) = _EncodedBlock.of(
        block
    ), _TreeRouting.of(rules)
    paths = (
        compute_paths(is_above, tests, codes.shape[1])
        .take(sample_idx, mode="wrap")
        .astype(np.intp)
    )
    hist_offsets = paths * (2 * N_BINS)
    feature_offsets = np.zeros((candidates.shape[1], tests.size + 1), np.intp)
    feature_offsets[:, frontier_paths] = candidates.T * codes.shape[1]
    counts = np.empty((*candidates.shape, 2 * N_BINS), np.int32)
    indices = np.empty_like(paths)
    for i, offsets in enumerate(feature_offsets):
        # All indices are in range; mode="wrap" only avoids NumPy's bounds check and a copy.
        offsets.take(paths, out=indices, mode="wrap")
        indices += sample_idx
        np.add(hist_offsets, codes.take(indices, mode="wrap"), out=indices)
        counts[:, i] = np.bincount(indices, weights, len(offsets) * 2 * N_BINS).reshape(
            len(offsets), -1
        )[frontier_paths]
    return counts


def _select_splits(counts: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Select the best split for each node of a level, given `_compute_histograms` summed over all shards."""
    counts = counts.reshape(*candidates.shape, N_BINS, 2)
    nodes = np.zeros(len(candidates), _NODE)
    node_ids = np.arange(len(candidates))
    nodes["splits"], best_candidate, nodes["last_bin"] = find_best_splits(
        np.moveaxis(counts, 0, -1)
    )
    cum_counts = counts[node_ids, best_candidate].cumsum(axis=1)
    left = cum_counts[node_ids, nodes["last_bin"]]
    nodes["feature"], nodes["sides"] = candidates[node_ids, best_candidate], np.stack(
        [left, cum_counts[:, -1] - left], axis=1
    )
    return nodes


def _flatten_tree_levels(levels: list[np.ndarray], edges: np.ndarray) -> list:
    """Return a tree's size and its node arrays in the `TreeEnsemble` layout."""
    nodes = np.concatenate(levels)
    internal = np.flatnonzero(nodes["splits"])
    label_counts = np.vstack(
        [nodes["sides"][0].sum(axis=0), nodes["sides"][internal].reshape(-1, 2)]
    )
    n_nodes = len(label_counts)
    n_rows = label_counts.sum(axis=1)
    (feature, to_child), threshold = np.zeros((2, n_nodes), int), np.full(
        n_nodes, np.inf
    )
    feature[internal], to_child[internal] = (
        nodes["feature"][internal],
        1 + 2 * np.arange(len(internal)) - internal,
    )
    threshold[internal] = edges[feature[internal], nodes["last_bin"][internal]]
    return [
        [n_nodes],
        feature,
        threshold,
        to_child,
        n_rows,
        label_counts[:, 1] / np.maximum(n_rows, 1),
    ]

"""Random forest classifier with bootstrap sampling, Gini impurity, and sqrt(n_features) candidate features per node."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame

from tickloom.models.base import SEED, TrainingSummary, summarize_training_data
from tickloom.models.kernels.trees import N_BINS, build_forest
from tickloom.models.large_forest import ForestModel, fit_large_forest
from tickloom.models.own import LocalForestModel
from tickloom.models.shards import get_shard_count
from tickloom.models.spark_ml import SparkMlEstimator, SparkMlModel
from tickloom.operators.dataset import TARGET
from tickloom.operators.indicators import FEATURES
from tickloom.validation import require_positive

# Maximum tree depth supported by Spark ML.
DEEPEST = 30

# Above this row count, Spark ML's per-row, per-tree state costs far more than building histograms per shard.
MAX_SPARK_ML_ROWS = 250_000

# Deeper trees have too many nodes for a shard to build a whole level's histograms at once; Spark ML batches the nodes.
_DEEPEST_BY_LEVEL = 12

# Caching each row's node id per tree is faster than traversing the trees at every level, provided it fits in memory.
_NODE_IDS_PER_CORE = 50_000_000


@dataclass(frozen=True)
class RandomForestEstimator:
    """A random forest estimator. `max_depth=None` means unlimited for per-symbol models and `DEEPEST` for global ones."""

    n_trees: int = 200
    max_depth: int | None = 6
    seed: int = SEED

    def __post_init__(self) -> None:
        require_positive(n_trees=self.n_trees, max_depth=self._depth)

    @property
    def _depth(self) -> int:
        return DEEPEST if self.max_depth is None else self.max_depth

    def grows_by_level(self, n_rows: int) -> bool:
        """Return whether fitting `n_rows` rows gives a `ForestModel`, whose upper levels do not depend on `max_depth`."""
        return n_rows > MAX_SPARK_ML_ROWS and self._depth <= _DEEPEST_BY_LEVEL

    def fit(
        self,
        df: DataFrame,
        features: Sequence[str] = FEATURES,
        label: str = TARGET,
        summary: TrainingSummary | None = None,
    ) -> SparkMlModel | ForestModel:
        """Fit one forest on all rows, using Spark ML or, for large datasets, per-shard histograms."""
        summary = summary or summarize_training_data(
            df, features, label, with_moments=False
        )
        if self.grows_by_level(summary.n_rows):
            n_shards = get_shard_count(summary.n_rows)
            return fit_large_forest(
                df, features, label, n_shards, self.n_trees, self._depth, self.seed
            )
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        forest = RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self._depth,
            maxBins=N_BINS,
            featureSubsetStrategy=str(math.isqrt(len(features))),
            cacheNodeIds=summary.n_rows * self.n_trees <= n_cores * _NODE_IDS_PER_CORE,
            seed=self.seed,
        )
        return SparkMlEstimator(forest).fit(df, features, label, summary)

    def fit_own(self, train: np.ndarray) -> LocalForestModel:
        """Fit a local forest on one symbol's rows within a task, where Spark ML is unavailable."""
        return LocalForestModel(
            build_forest(train, self.n_trees, self.max_depth, self.seed)
        )

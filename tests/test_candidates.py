"""Tests that sharing computation between hyperparameter search candidates does not change the fitted models."""

import numpy as np
import pytest

from tickloom.models import forest
from tickloom.models.forest import RandomForestEstimator
from tickloom.operators.dataset import TARGET
from tickloom.operators.indicators import FEATURES


@pytest.fixture
def rows(spark, monkeypatch):
    monkeypatch.setattr(forest, "MAX_SPARK_ML_ROWS", 0)
    features_df = spark.range(0, 300, 1, 1).selectExpr(
        *(f"randn({seed}) {name}" for seed, name in enumerate(FEATURES))
    )
    return features_df.selectExpr("*", f"int(rsi > 0.5) {TARGET}")


def test_forest_is_independent_of_shard_and_tree_batch_sizes(rows, monkeypatch):
    baseline = forest.fit_large_forest(rows, FEATURES, TARGET, 5, 4, 2, 0)
    monkeypatch.setattr("tickloom.models.large_forest._MAX_SHARDS_PER_TASK", 1)
    monkeypatch.setattr("tickloom.models.large_forest._MAX_HELD_COUNTS", 1)
    np.testing.assert_equal(
        forest.fit_large_forest(rows, FEATURES, TARGET, 5, 4, 2, 0).trees,
        baseline.trees,
    )

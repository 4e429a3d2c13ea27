"""Tests for random forest preprocessing: balanced partitions and no unnecessary data passes or statistics."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tickloom.models import forest, large_forest, shards
from tickloom.models.kernels.trees import N_BINS
from tickloom.operators.layout import repartition_evenly


@pytest.mark.parametrize(
    ("n_rows", "n_tasks"), [(0, 1), (50_000, 2), (1_000_001, 4), (4_200_000, 10)]
)
def test_repartition_colocates_symbols_and_fills_task_waves(spark, n_rows, n_tasks):
    repartitioned_df = repartition_evenly(
        spark.range(900).selectExpr("string(id % 300) AS symbol"), n_rows
    )
    assignments = repartitioned_df.select("symbol", spark_partition_id()).collect()
    assert (
        len(assignments),
        len(set(assignments)),
        len({partition_id for _, partition_id in assignments}),
    ) == (900, 300, n_tasks)


def test_forest_fit_skips_stddev_and_separate_binning_pass(spark, monkeypatch):
    monkeypatch.setattr(forest, "MAX_SPARK_ML_ROWS", 0)
    monkeypatch.setattr(F, "stddev_pop", lambda _: pytest.fail("a deviation was taken"))
    monkeypatch.setattr(
        shards.Shards, "sum", lambda *_: pytest.fail("the shards were read for a sum")
    )
    df = spark.range(320).selectExpr("double(id) AS x", "int(id > 100) AS label")
    assert forest.RandomForestEstimator(1, 1).fit(df, ["x"], "label").trees.threshold[
        0
    ] == pytest.approx(100)
    with pytest.raises(ValueError, match="both labels"):
        forest.RandomForestEstimator(1, 1).fit(df.filter("label = 1"), ["x"], "label")


@pytest.mark.parametrize(("n_rows", "n_collected"), [(2, 64), (700, 64), (700, 2)])
def test_quantiles_computed_during_sharding_match_separate_pass(
    spark, monkeypatch, n_rows, n_collected
):
    def compute_reference_quantiles(blocks):
        values = np.sort(np.concatenate([np.empty((0, 3)), *blocks])[:, :2], axis=0)
        quantiles = (
            values[np.arange(1, N_BINS) * len(values) // N_BINS]
            if len(values)
            else np.zeros((N_BINS - 1, 2))
        )
        return len(values) * np.append(1, quantiles.T)

    def compute_shard_quantiles(blocks):
        return weighted_quantiles(2, blocks)

    monkeypatch.setattr(shards, "MAX_COLLECTED_VECTORS", n_collected)
    df = spark.range(n_rows).selectExpr(
        "sin(id) AS x", "cos(id) AS y", "id % 2 AS label"
    )
    shuffled = shards.shuffle_into_shards(df, df.columns, 5)
    weighted_quantiles = large_forest._compute_weighted_quantiles
    with shards.sharded_with_sum(shuffled, 5, compute_shard_quantiles) as (
        cached_shards,
        totals,
    ):
        assert totals[0] == n_rows
        np.testing.assert_array_equal(
            totals, cached_shards.sum(compute_reference_quantiles)
        )

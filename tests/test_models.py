import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from tests.helpers import assert_same_rows, columns
from tickloom.functions.metrics import log_loss, to_log_odds
from tickloom.models import shards
from tickloom.models.forest import RandomForestEstimator
from tickloom.models.logistic import LogisticEstimator
from tickloom.models.network import NetworkEstimator
from tickloom.models.spark_ml import SparkMlEstimator
from tickloom.models.strategy import (
    fit_classifiers,
    run_strategy,
    score_models,
    union_by_model,
)
from tickloom.operators.dataset import TARGET
from tickloom.operators.indicators import FEATURES
from tickloom.storage.table import read_table

N_ROWS = 3000
CLASSIFIERS = {
    "logistic": LogisticEstimator(),
    "forest": RandomForestEstimator(n_trees=15),
    "network": NetworkEstimator(max_passes=12),
}


@pytest.fixture(scope="module")
def rows(spark):
    """Synthetic data for three symbols over 1,000 days, where the price tends to rise when `rsi` exceeds `macd`."""
    rng = np.random.default_rng(11)
    features = dict(zip(FEATURES, rng.normal(size=(len(FEATURES), N_ROWS))))
    label = features["rsi"] - features["macd"] + rng.normal(0, 0.3, N_ROWS) > 0
    table = pa.table(
        {"id": np.arange(N_ROWS), **features, TARGET: label.astype("int32")}
    )
    return spark.createDataFrame(table).selectExpr(
        "string(id % 3) AS symbol",
        "cast(date_add('2021-01-01', int(id / 3)) AS timestamp_ntz) AS ts",
        *FEATURES,
        TARGET,
        f"if(id < {N_ROWS * 0.7}, 'train', 'test') AS split",
    )


def perturb_rows(df, condition):
    """Distort `rsi` and flip the label in rows that match `condition`."""
    replacements = {"rsi": "rsi * -50", TARGET: f"1 - {TARGET}"}
    return df.withColumns(
        {
            name: F.expr(f"if({condition}, {expr}, {name})")
            for name, expr in replacements.items()
        }
    )


@pytest.mark.parametrize(
    "classifier",
    [
        RandomForestEstimator(n_trees=15),
        NetworkEstimator(max_passes=3, batch_rows=50, steps_apart=15),
    ],
)
def test_seeded_model_is_independent_of_core_count(rows, monkeypatch, classifier):
    def fit_and_score(n_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        return classifier.fit(rows.repartition(n_cores)).score(rows).toArrow()

    assert_same_rows(fit_and_score(1), fit_and_score(7), atol=0)


def test_network_uses_each_row_once_per_epoch_with_fixed_batch_size(rows, monkeypatch):
    calls, original_sum = [], shards.Shards.sum

    def spy_sum(self, shard_fn):
        state, batch_rows, _ = shard_fn.args
        totals = original_sum(self, shard_fn)
        calls.append((batch_rows, totals[0], state[0]))
        return totals

    monkeypatch.setattr(shards.Shards, "sum", spy_sum)
    NetworkEstimator(
        hidden_layers=[2], max_passes=2, batch_rows=20, steps_apart=17
    ).fit(rows)
    batch_rows, n_rows, start_steps = zip(*calls)
    assert (
        batch_rows == (20,) * 6
        and sum(n_rows[:3]) == N_ROWS
        and n_rows[:3] == n_rows[3:]
    )
    assert np.diff(start_steps) == pytest.approx(17, abs=2)


def test_slices_are_disjoint_and_cover_all_rows(rows):
    with shards.sliced(rows, ["rsi"], n_slices=3, n_shards=2) as slices:
        slice_values = [
            np.concatenate(
                [np.frombuffer(row.doubles) for row in data_slice.packed.collect()]
            )
            for data_slice in slices
        ]
    assert sorted(np.concatenate(slice_values)) == sorted(columns(rows)["rsi"])
    assert min(map(len, slice_values)) > 0.9 * N_ROWS / 3


@pytest.mark.parametrize("n_rows", [1, 40_000, 40_001, 10**6, 10**10])
def test_rows_per_network_replica_per_slice_are_bounded(n_rows):
    n_slices, n_replicas = NetworkEstimator().slices_and_copies(n_rows)
    assert (
        n_rows <= n_slices * n_replicas * 40_000
        and n_slices <= n_replicas <= n_slices + 2
    )


def test_larger_training_set_reaches_lower_loss_in_fewer_epochs(spark):
    def make_dataset(n_rows, seed):
        features_df = spark.range(n_rows, numPartitions=2).selectExpr(
            f"randn({seed}) AS x", f"randn({seed + 9}) AS y"
        )
        return features_df.withColumn(TARGET, F.expr("int(x * y > 0)"))

    def compute_holdout_loss(n_rows, n_passes):
        model = NetworkEstimator(
            max_passes=n_passes, batch_rows=20, steps_apart=50
        ).fit(make_dataset(n_rows, 1), ["x", "y"])
        loss = log_loss(col(TARGET), to_log_odds(col("probability")))
        return model.score(make_dataset(5000, 100)).agg(loss).first()[0]

    assert compute_holdout_loss(40_000, n_passes=1) < compute_holdout_loss(
        4000, n_passes=2
    )


def test_scores_multiple_models_in_single_pass(rows):
    models = fit_classifiers(rows, CLASSIFIERS)
    scored_df = score_models(rows, models)
    assert "Union" not in scored_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(
        scored_df,
        union_by_model({name: model.score(rows) for name, model in models.items()}),
    )


def test_logistic_fit_matches_spark_ml(rows):
    estimator = LogisticRegression(
        regParam=1 / (0.05 * N_ROWS), standardization=False, tol=1e-10
    )
    expected = SparkMlEstimator(estimator).fit(rows).stages.stages[-1]
    model = LogisticEstimator(loss_weight=0.05).fit(rows)
    assert [*model.weights, model.intercept] == pytest.approx(
        [*expected.coefficients, expected.intercept], abs=1e-4
    )


def test_multi_stage_aggregation_matches_single_shard_fit(rows, monkeypatch):
    single_shard_model = LogisticEstimator().fit(rows)
    monkeypatch.setattr(shards, "MAX_SHARD_ROWS", 600)
    monkeypatch.setattr(shards, "MAX_COLLECTED_VECTORS", 3)
    assert LogisticEstimator().fit(rows.repartition(5)).weights == pytest.approx(
        single_shard_model.weights, abs=1e-9
    )


def test_fit_is_unchanged_when_cached_shards_are_evicted(rows, monkeypatch):
    estimator = NetworkEstimator(max_passes=3)
    original_sum = shards.Shards.sum

    def sum_and_unpersist(self, shard_fn):
        total = original_sum(self, shard_fn)
        self.packed.unpersist(blocking=True)
        return total

    monkeypatch.setattr(shards, "MAX_SHARD_ROWS", 1000)
    expected = estimator.fit(rows)
    monkeypatch.setattr(shards.Shards, "sum", sum_and_unpersist)
    assert estimator.fit(rows) == expected


def test_network_averaged_across_shards_is_accurate(rows, monkeypatch):
    monkeypatch.setattr(shards, "MAX_SHARD_ROWS", 6000)
    replicated_df = rows.withColumn("copy", explode(sequence(lit(1), lit(8))))
    model = NetworkEstimator(max_passes=5).fit(replicated_df.filter("split = 'train'"))
    predictions = columns(model.score(rows.filter("split = 'test'")))
    assert np.mean(np.equal(predictions["prediction"], predictions[TARGET])) > 0.8


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.filter(f"{TARGET} = 1"),
        lambda df: df.limit(0),
        lambda df: df.withColumn("rsi", F.expr("if(symbol = '0', double('NaN'), rsi)")),
        lambda df: df.drop("rsi"),
    ],
    ids=["one label", "no rows", "missing values", "missing column"],
)
def test_fit_rejects_invalid_training_data(rows, change):
    for classifier in CLASSIFIERS.values():
        with pytest.raises(ValueError):
            classifier.fit(change(rows))


def test_strategy_supports_non_probabilistic_classifier_on_selected_features(rows):
    predictions = columns(
        run_strategy(rows, LinearSVC(maxIter=3), ["macd", "rsi"]).predictions
    )
    assert set(predictions["probability"]) == {None}
    assert np.mean(np.equal(predictions["prediction"], predictions[TARGET])) > 0.8


def get_refresh_causes(store, df, classifiers, min_growth=0.5, **options):
    return dict(store.refresh(df, classifiers, min_growth, **options).collect())

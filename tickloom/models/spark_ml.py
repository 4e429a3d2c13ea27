"""Adapter for using any `pyspark.ml` classifier as a price direction model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickloom.folders import while_cached
from tickloom.models.base import (
    TrainingSummary,
    summarize_training_data,
    add_score_columns,
)
from tickloom.models.shards import get_shard_count, shuffle_into_shards
from tickloom.operators.dataset import TARGET
from tickloom.operators.indicators import FEATURES
from tickloom.validation import require_columns

# Ensembles have a high per-row cost, so even small shards justify the task overhead.
_MIN_SHARD_ROWS = 2_500

_COLUMN_PARAMS = {
    "featuresCol": "_vector",
    "rawPredictionCol": "_raw_prediction",
    "probabilityCol": "_probabilities",
    "predictionCol": "_prediction",
}


@dataclass(frozen=True)
class SparkMlModel:
    """A fitted pipeline consisting of a feature assembler and a classifier."""

    features: list[str]
    stages: PipelineModel

    def score(self, df: DataFrame) -> DataFrame:
        """Add the classifier's `prediction` and `probability` (null if the classifier does not provide one)."""
        require_columns(df, self.features, "feature")
        scored_df = self.stages.transform(df)
        has_probability = _COLUMN_PARAMS["probabilityCol"] in scored_df.columns
        probability = (
            vector_to_array(_COLUMN_PARAMS["probabilityCol"])[1]
            if has_probability
            else lit(None).cast("double")
        )
        prediction = col(_COLUMN_PARAMS["predictionCol"])
        return add_score_columns(
            scored_df, self.features, probability, prediction
        ).drop(*_COLUMN_PARAMS.values())

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total impurity decrease. Only available for tree models."""
        return dict(
            zip(
                self.features,
                self.stages.stages[-1].featureImportances.toArray().tolist(),
                strict=True,
            )
        )


@dataclass(frozen=True)
class SparkMlEstimator:
    """Wrapper that fits a copy of `estimator`, setting its column parameters automatically."""

    estimator: Estimator

    def fit(
        self,
        df: DataFrame,
        features: Sequence[str] = FEATURES,
        label: str = TARGET,
        summary: TrainingSummary | None = None,
    ) -> SparkMlModel:
        """Fit on all rows, partitioned and sorted by content hash so a given seed is reproducible on any cluster."""
        n_shards = get_shard_count(
            (summary or summarize_training_data(df, features, label)).n_rows,
            _MIN_SHARD_ROWS,
        )
        assembler = VectorAssembler(
            inputCols=list(features),
            outputCol=_COLUMN_PARAMS["featuresCol"],
            handleInvalid="keep",
        )
        column_params = {**_COLUMN_PARAMS, "labelCol": label}
        param_map = {
            param: column_params[param.name]
            for param in self.estimator.params
            if param.name in column_params
        }
        with while_cached(
            shuffle_into_shards(df, [*features, label], n_shards)
        ) as shuffled_df:
            fitted_model = self.estimator.fit(
                assembler.transform(shuffled_df), param_map
            )
        return SparkMlModel(list(features), PipelineModel([assembler, fitted_model]))

"""Market-wide summary statistics of the training data, for exploratory feature analysis before model fitting."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    floor,
    least,
    lit,
    percentile_approx,
    when,
)

from tickloom.folders import while_cached
from tickloom.functions.missing import nan_to_null
from tickloom.functions.reshape import explode_rows, alias_columns
from tickloom.operators.dataset import TARGET
from tickloom.operators.indicators import RETURN
from tickloom.operators.layout import create_small_dataframe
from tickloom.operators.rules import rounded_rsi
from tickloom.validation import require_columns

# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

RSI_BAND_WIDTH = 10


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each pair of `columns`, which must have no missing values.

    The correlation is null if either column is constant.
    """
    require_columns(df, columns, "feature")
    columns = sorted(columns)
    vectors = (
        VectorAssembler(inputCols=columns, outputCol="vector")
        .transform(df)
        .select("vector")
    )
    with while_cached(vectors):
        n_rows = vectors.count()
        matrix = Correlation.corr(vectors, "vector").first()[0] if n_rows > 1 else None
    pairs = [
        (a, b, n_rows, None if matrix is None else float(matrix[i, j]))
        for (i, a), (j, b) in combinations(enumerate(columns), 2)
    ]
    correlations = create_small_dataframe(
        df.sparkSession,
        pairs,
        "name_a string, name_b string, n_rows bigint, correlation double",
    )
    return correlations.withColumn("correlation", nan_to_null("correlation"))


def quantiles_by_split(
    df: DataFrame, features: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles per split and feature by merging per-partition sketches."""
    require_columns(df, features, "feature")
    fractions = [pct / 100 for pct in percentiles]
    quantiles = df.groupBy("split").agg(
        count("*").alias("n_rows"),
        *alias_columns(
            {
                name: percentile_approx(name, fractions, QUANTILE_ACCURACY)
                for name in features
            }
        ),
    )
    estimates = explode_rows(
        {"pct": pct, "estimate": col("estimates")[i]}
        for i, pct in enumerate(percentiles)
    )
    return (
        quantiles.unpivot(["split", "n_rows"], list(features), "feature", "estimates")
        .select("split", "feature", "n_rows", estimates)
        .select("split", "feature", "pct", "n_rows", "estimate")
    )


def up_rate_by_rsi_band(df: DataFrame) -> DataFrame:
    """Compute the fraction of rows whose next bar rises, by split, RSI band and direction of the last move."""
    band = least(
        floor(rounded_rsi() / RSI_BAND_WIDTH) * RSI_BAND_WIDTH,
        lit(100 - RSI_BAND_WIDTH),
    )
    last_move = (
        when(col(RETURN) > 0, "up").when(col(RETURN) < 0, "down").otherwise("flat")
    )
    return df.groupBy(
        "split", band.cast("int").alias("rsi_band"), last_move.alias("last_move")
    ).agg(
        count("*").alias("n_rows"),
        count_distinct("symbol").alias("n_symbols"),
        avg(TARGET).alias("up_rate"),
    )

"""Model comparison operators. Inputs are aligned timelines (see `alignment`)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    floor,
    lit,
    try_divide,
    when,
)

from tickloom.folders import materialize
from tickloom.functions.compounding import equity_curve, final_equity, compound_growth
from tickloom.functions.metrics import as_indicator, hit_rate
from tickloom.functions.periods import month_start
from tickloom.functions.reshape import explode_rows
from tickloom.functions.series import BAR_SERIES, RUN_SERIES, SeriesSpec
from tickloom.operators.classification import (
    LABEL,
    add_binary_metrics,
    compute_confusion_counts,
)
from tickloom.operators.joins import fan_out_join
from tickloom.operators.long_series import (
    CUMULATIVE,
    SUM,
    UNBOUNDED,
    WindowAggregate,
    add_window_aggregates,
)

METRIC_COLUMNS = ("accuracy", "precision", "recall", "f1")
FINAL_EQUITY_COLUMNS = ("final_equity_strategy", "final_equity_buy_hold")

# Differences below these tolerances are floating-point error and count as ties.
EQUITY_TOLERANCE = 1e-9
ACCURACY_TOLERANCE = 1e-12

_BITS_PER_WORD = 64
_MODELS_PER_HOT_SYMBOL = 300


def final_equity_aggregates() -> list[Column]:
    """Return aggregate expressions that compute `FINAL_EQUITY_COLUMNS` from `strategy_return` and `ret`."""
    return [
        final_equity(col(ret)).alias(name)
        for ret, name in zip(("strategy_return", "ret"), FINAL_EQUITY_COLUMNS)
    ]


def summarize_runs(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Compute confusion counts, `n_labeled`, `METRIC_COLUMNS` and `FINAL_EQUITY_COLUMNS` per run in one aggregation.

    Requires a `strategy_return` column. The positive class is the run's `positive_label` if present, otherwise 1.
    """
    positive_label = (
        F.max("positive_label") if "positive_label" in df.columns else lit(1)
    )
    counts_df = compute_confusion_counts(
        df,
        RUN_SERIES.keys,
        label,
        [positive_label.alias("positive_label"), *final_equity_aggregates()],
    )
    return add_binary_metrics(counts_df, col("positive_label"))


def summarize_months(df: DataFrame) -> DataFrame:
    """Compute accuracy and compound growth per run and calendar month. Requires a `strategy_return` column."""
    return df.groupBy(*RUN_SERIES.keys, month_start("ts").alias("month_start")).agg(
        count(LABEL).alias("n_labeled"),
        hit_rate(col(LABEL), col("prediction")).alias("accuracy"),
        compound_growth(col("strategy_return")).alias("strategy_growth"),
        compound_growth(col("ret")).alias("buy_hold_growth"),
    )


def rank_models(summary_df: DataFrame) -> DataFrame:
    """Aggregate the output of `summarize_runs` to one row per model name, with its accuracy rank in `place`.

    The median is exact. It is computed by rank because Spark's built-in would gather all of a model's values in one task.
    """
    equity, buy_hold = map(col, FINAL_EQUITY_COLUMNS)
    has_equity = as_indicator(equity.isNotNull())
    ranked_df = add_window_aggregates(
        materialize(
            summary_df.select(
                *RUN_SERIES.keys,
                "n_labeled",
                (col("tp") + col("tn")).alias("hits"),
                *FINAL_EQUITY_COLUMNS,
            )
        ),
        SeriesSpec(("model",), ("final_equity_strategy", "symbol")),
        {
            "rank": WindowAggregate(SUM, has_equity, CUMULATIVE),
            "n_ranked": WindowAggregate(SUM, has_equity, UNBOUNDED),
        },
    )
    is_median_row = (2 * col("rank") - col("n_ranked")).between(0, 2)
    models_df = ranked_df.groupBy("model").agg(
        count("*").alias("n_symbols"),
        F.sum("n_labeled").alias("n_labeled"),
        try_divide(F.sum("hits"), F.sum("n_labeled")).alias("accuracy"),
        avg(when(is_median_row, equity)).alias("median_equity"),
        count_if(equity - buy_hold > EQUITY_TOLERANCE).alias("n_beating"),
    )
    return _add_accuracy_rank(materialize(models_df))


def _add_accuracy_rank(models_df: DataFrame) -> DataFrame:
    """Add `place` by sorting each model's threshold (accuracy + tolerance) with all accuracies and counting those at or above it."""
    accuracy = col("accuracy")
    is_threshold = col("_is_level")
    sort_entries = [
        {"_key": -accuracy, "_is_level": False},
        {"_key": -(accuracy + ACCURACY_TOLERANCE), "_is_level": True},
    ]
    cumulative_df = add_window_aggregates(
        models_df.select("*", lit(True).alias("_all"), explode_rows(sort_entries)),
        SeriesSpec(("_all",), ("_key", "_is_level", "model")),
        {
            "n_better": WindowAggregate(
                SUM, as_indicator(~is_threshold & accuracy.isNotNull()), CUMULATIVE
            )
        },
    )
    rank = when(accuracy.isNotNull(), (col("n_better") + 1).cast("int"))
    return cumulative_df.filter(is_threshold).select(
        *models_df.columns, rank.alias("place")
    )


def compute_pairwise_agreement(df: DataFrame) -> DataFrame:
    """Compute the prediction agreement rate for each pair of model names, over all symbols where both have a run.

    Requires `bar_no`, the row number within the symbol's timeline. To avoid a row-level self-join, each run's
    predictions are packed into 64-bit words, and runs are compared word by word with a bit count.
    """
    bar_index = col("bar_no") - 1
    prediction_bit = call_function(
        "shiftleft",
        col("prediction").cast("bigint"),
        (bar_index % _BITS_PER_WORD).cast("int"),
    )
    grouped_by_word = df.groupBy(
        "symbol", floor(bar_index / _BITS_PER_WORD).alias("word"), "model"
    )
    bitmaps_df = materialize(
        grouped_by_word.agg(
            bit_or(prediction_bit).alias("ups"), count("*").alias("n_rows")
        )
    )
    left_df, right_df = (
        bitmaps_df.withColumnsRenamed(
            {c: f"{c}_{side}" for c in ("model", "ups", "n_rows")}
        )
        for side in "ab"
    )
    up_bits_a = col("ups_a")
    up_bits_b = col("ups_b")
    pairs_df = (
        fan_out_join(
            left_df,
            SeriesSpec(("symbol", "word"), ("model_a",)),
            right_df,
            _MODELS_PER_HOT_SYMBOL,
        )
        .filter(col("model_a") < col("model_b"))
        .groupBy("model_a", "model_b")
        .agg(
            count_if(col("word") == 0).alias("n_symbols"),
            F.sum("n_rows_a").alias("n_rows"),
            F.sum(bit_count(up_bits_a.bitwiseAND(up_bits_b))).alias("n_both_up"),
            F.sum(col("n_rows_b") - bit_count(up_bits_a.bitwiseOR(up_bits_b))).alias(
                "n_both_down"
            ),
        )
    )
    return pairs_df.withColumn(
        "agreement", (col("n_both_up") + col("n_both_down")) / col("n_rows")
    )


def backtest_majority_vote(df: DataFrame) -> DataFrame:
    """Compute the equity curve from going long when more than half of a symbol's models are long. Ties stay flat."""
    votes_df = (
        df.groupBy(*BAR_SERIES.columns)
        .agg(
            count("*").alias("n_models"),
            F.sum("prediction").alias("n_long"),
            F.max("ret").alias("ret"),
        )
        .withColumn("vote", as_indicator(2 * col("n_long") > col("n_models")))
    )
    return votes_df.withColumn(
        "equity", equity_curve(col("ret") * col("vote"), BAR_SERIES)
    ).drop("ret")

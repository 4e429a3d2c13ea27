"""Classification metrics. `compute_confusion_counts` aggregates the rows once, and the reports reuse those counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, try_divide, when

from tickloom.folders import materialize
from tickloom.functions.metrics import (
    CONFUSION_CELLS,
    ClassScores,
    accuracy,
    cell_counts,
    n_labeled,
    signed_class,
)
from tickloom.functions.reshape import explode_rows
from tickloom.functions.series import RUN_SERIES, SeriesSpec
from tickloom.operators.long_series import (
    CUMULATIVE,
    SUM,
    WindowAggregate,
    add_window_aggregates,
)

CLASSES = (0, 1)
LABEL = "true_label"


def compute_confusion_counts(
    df: DataFrame,
    keys: Sequence[str] = RUN_SERIES.keys,
    label: str = LABEL,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Count `tp`, `fp`, `fn` and `tn` for `prediction` per key, computing any `extra_aggs` in the same pass."""
    return df.groupBy(*keys).agg(
        *cell_counts(col(label), col("prediction")), *extra_aggs
    )


def add_binary_metrics(
    counts_df: DataFrame, positive_label: int | Column = 1
) -> DataFrame:
    """Add `n_labeled`, `accuracy`, and positive-class `precision`, `recall` and `f1`. Metrics are null without labels."""
    metrics = {
        name: when(n_labeled() > 0, metric)
        for name, metric in ClassScores.of(positive_label).ratios().items()
    }
    return counts_df.withColumns(
        {"n_labeled": n_labeled(), "accuracy": accuracy(), **metrics}
    )


def to_confusion_cells(
    counts_df: DataFrame, keys: Sequence[str] = RUN_SERIES.keys
) -> DataFrame:
    """Unpivot the counts to four rows per key, one per `actual` and `predicted` pair. `n_rows` is null without labels."""
    cells = explode_rows(
        {
            "actual": actual,
            "predicted": predicted,
            "n_rows": when(n_labeled() > 0, col(name)),
        }
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return counts_df.select(*keys, cells)


def to_class_rows(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return two rows per key, one per `target_class`, with the class's counts and metrics and the overall accuracy."""
    scores_by_class = {
        target_class: ClassScores.of(target_class) for target_class in CLASSES
    }
    class_rows = explode_rows(
        {
            "target_class": target_class,
            "support": s.support,
            "n_predicted": s.predictions,
            "n_correct": s.hits,
            **s.ratios(),
        }
        for target_class, s in scores_by_class.items()
    )
    return counts_df.select(*keys, class_rows, accuracy().alias("accuracy"))


def to_class_report(
    counts_df: DataFrame, keys: Sequence[str] = RUN_SERIES.keys
) -> DataFrame:
    """Return a `report_row` for each class present in the labels or predictions, plus `macro` and `weighted` averages."""
    down, up = map(ClassScores.of, CLASSES)
    down_metrics = down.ratios()
    up_metrics = up.ratios()
    has_down, has_up = (
        scores.support + scores.predictions > 0 for scores in (down, up)
    )
    n_classes = has_down.cast("int") + has_up.cast("int")
    total = n_labeled()
    macro_avg = {
        name: (down_metrics[name] + up_metrics[name]) / n_classes for name in up_metrics
    }
    weighted_avg = {
        name: (down_metrics[name] * down.support + up_metrics[name] * up.support)
        / total
        for name in up_metrics
    }
    report = explode_rows(
        [
            {
                "report_row": "0",
                **down_metrics,
                "support": down.support,
                "_shown": has_down,
            },
            {"report_row": "1", **up_metrics, "support": up.support, "_shown": has_up},
            {"report_row": "macro", **macro_avg, "support": total, "_shown": True},
            {
                "report_row": "weighted",
                **weighted_avg,
                "support": total,
                "_shown": True,
            },
        ]
    )
    return (
        counts_df.filter(total > 0)
        .select(*keys, report, accuracy().alias("accuracy"))
        .filter("_shown")
        .drop("_shown")
    )


def compare_directions(
    df: DataFrame, keys: Sequence[str] = RUN_SERIES.columns, label: str = LABEL
) -> DataFrame:
    """Return the actual and predicted direction of each labeled row, encoded as both 0/1 and -1/+1."""
    actual = col(label)
    predicted = col("prediction")
    return df.filter(actual.isNotNull()).select(
        *keys,
        actual.alias("actual_up"),
        predicted.alias("predicted_up"),
        signed_class(actual).alias("actual_signal"),
        signed_class(predicted).alias("pred_signal"),
    )


def compute_auc(
    df: DataFrame, keys: Sequence[str], score: str, label: str = LABEL
) -> DataFrame:
    """Compute `n_up`, `n_down` and the ROC `auc` per key.

    AUC is the probability that an up row scores higher than a down row, with ties counting as half.
    Rows are first counted per distinct score. The cumulative sum over scores is split into chunks where
    needed, so the result is exact even if one key has a different score on every row.
    """
    n_up, n_down = col("n_up"), col("n_down")
    score_counts_df = materialize(
        df.filter(isnotnull(label))
        .groupBy(*keys, score)
        .agg(
            count_if(col(label) == 1).alias("n_up"),
            count_if(col(label) == 0).alias("n_down"),
        )
    )
    cumulative_df = add_window_aggregates(
        score_counts_df,
        SeriesSpec(tuple(keys), (score,)),
        {"down_so_far": WindowAggregate(SUM, n_down, CUMULATIVE)},
    )
    u_statistic = F.sum(n_up * (col("down_so_far") - n_down / 2))
    return cumulative_df.groupBy(*keys).agg(
        F.sum(n_up).alias("n_up"),
        F.sum(n_down).alias("n_down"),
        try_divide(u_statistic, F.sum(n_up).cast("double") * F.sum(n_down)).alias(
            "auc"
        ),
    )

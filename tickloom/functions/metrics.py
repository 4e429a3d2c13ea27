"""Binary classification metrics, derived from four confusion counts that Spark can aggregate before the shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count_if,
    exp,
    expr,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

# The (actual, predicted) classes of each confusion matrix cell.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def as_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def predicted_class(exposure: Column) -> Column:
    """Return 1 for a long position and 0 for a flat or short one."""
    return as_indicator(exposure > 0)


def signed_class(label: Column) -> Column:
    """Map classes 0 and 1 to directions -1 and +1."""
    return 2 * label - 1


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def hit_rate(label: Column, prediction: Column) -> Column:
    """Aggregate: the fraction of labeled rows predicted correctly, or null if there are none."""
    return avg((label == prediction).cast("double"))


def to_log_odds(probability: Column) -> Column:
    """Convert a probability to log odds, clipped to stay finite at 0 and 1."""
    return log(
        greatest(probability, lit(2.0**-52)) / greatest(1 - probability, lit(2.0**-52))
    )


def log_loss(label: Column, log_odds: Column) -> Column:
    """Aggregate: the mean negative log-likelihood (natural log) of the true class."""
    negative_margin = (1 - 2 * label) * log_odds
    return avg(
        greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(negative_margin)))
    )


def cell_counts(label: Column, prediction: Column) -> list[Column]:
    """Return the aggregates `tp`, `fp`, `fn` and `tn`, with 1 as the positive class. Unlabeled rows are ignored."""
    return [
        count_if((label == actual) & (prediction == predicted)).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]


@dataclass(frozen=True)
class ClassScores:
    """Per-class metrics, as expressions over the `cell_counts` columns."""

    hits: Column
    predictions: Column
    support: Column

    @classmethod
    def of(cls, target_class: int | Column) -> ClassScores:
        """Build the scores for `target_class`, which may vary by row."""
        is_positive = lit(target_class) == 1

        def select_by_class(positive_expr: str, negative_expr: str) -> Column:
            return when(is_positive, expr(positive_expr)).otherwise(expr(negative_expr))

        return cls(
            select_by_class("tp", "tn"),
            select_by_class("tp + fp", "tn + fn"),
            select_by_class("tp + fn", "tn + fp"),
        )

    def ratios(self) -> dict[str, Column]:
        """Return precision, recall and F1, each 0 when its denominator is 0."""
        return {
            "precision": ratio_or_zero(self.hits, self.predictions),
            "recall": ratio_or_zero(self.hits, self.support),
            "f1": ratio_or_zero(2 * self.hits, self.predictions + self.support),
        }


def n_labeled() -> Column:
    """Return the number of labeled rows from the `cell_counts` columns."""
    return expr("tp + fp + fn + tn")


def accuracy() -> Column:
    """Return accuracy from the `cell_counts` columns, or null if there are no labeled rows."""
    return try_divide(expr("tp + tn"), n_labeled())

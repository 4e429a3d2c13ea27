"""Significance tests of models against the always-up baseline, with multiple testing correction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    sqrt,
    struct,
    when,
)

from tickloom.folders import materialize
from tickloom.functions.metrics import accuracy, n_labeled
from tickloom.functions.reshape import alias_columns
from tickloom.functions.series import RUN_SERIES, SeriesSpec
from tickloom.operators.long_series import (
    FOLLOWING,
    MIN,
    CUMULATIVE,
    SUM,
    UNBOUNDED,
    WindowAggregate,
    find_chunk_boundaries,
    add_window_aggregates,
)

# Beyond _TAIL_CUTOFF * sqrt(n_trials) from the mode, an outcome's probability underflows a double.
_TAIL_CUTOFF = 20


def sign_test_vs_always_up(
    counts: DataFrame, keys: Sequence[str] = RUN_SERIES.keys
) -> DataFrame:
    """Run an exact sign test on each row of confusion counts that has labels, returning its `p_value` and `q_value`.

    A model differs from the baseline only where it predicts 0. Of those predictions, `n_wins` are correct and
    `n_losses` are incorrect; under the null hypothesis, both outcomes are equally likely.
    """
    test_results = counts.filter(n_labeled() > 0).select(
        *keys,
        n_labeled().alias("n_labeled"),
        accuracy().alias("accuracy"),
        ((col("tp") + col("fn")) / n_labeled()).alias("always_up_accuracy"),
        col("tn").alias("n_wins"),
        col("fn").alias("n_losses"),
        binomial_tail_probability(col("tn"), col("fn")).alias("p_value"),
    )
    return add_q_values(materialize(test_results), keys)


def binomial_tail_probability(successes: Column, failures: Column) -> Column:
    """Return P(X >= successes) for X ~ Binomial(successes + failures, 0.5), or 1 if there are no trials.

    Terms are computed relative to the mode and summed outwards from it. This avoids overflow, preserves the precision
    of very small probabilities, and takes only O(sqrt(n_trials)) steps.
    """
    n_trials = (successes + failures).cast("bigint")
    mode = shiftright(n_trials + 1, 1)
    zero = lit(0.0)
    # By symmetry, P(X < successes) = P(X > failures).
    is_upper_tail = successes > failures
    tail_start = when(is_upper_tail, successes).otherwise(failures + 1)

    def accumulate(acc: Column, outcome: Column) -> Column:
        weight = acc["weight"]
        return struct(
            (weight * (n_trials - outcome) / (outcome + 1)).alias("weight"),
            (
                acc["all"] + when(2 * outcome == n_trials, weight).otherwise(2 * weight)
            ).alias("all"),
            (acc["tail"] + when(outcome >= tail_start, weight).otherwise(zero)).alias(
                "tail"
            ),
        )

    def to_probability(acc: Column) -> Column:
        return (
            when(is_upper_tail, acc["tail"]).otherwise(acc["all"] - acc["tail"])
            / acc["all"]
        )

    outcomes = sequence(
        mode, least(n_trials, mode + ceil(_TAIL_CUTOFF * sqrt(n_trials)))
    )
    return aggregate(
        outcomes,
        struct(*alias_columns({"weight": 1.0, "all": zero, "tail": zero})),
        accumulate,
        to_probability,
    )


def add_q_values(test_results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `q_value`, the minimum false discovery rate at which a test is significant (Benjamini and Hochberg, 1995).

    All tests form one series, ordered by `p_value` and their unique `keys`, which is split into chunks if it is long.
    The last of a group of tied p-values has the correct rank, and each row takes the minimum over itself and all
    following rows, so ties get the same q-value.
    """
    series = SeriesSpec(("_all",), ("p_value", *keys))
    df = test_results.withColumn("_all", lit(True))
    boundaries = find_chunk_boundaries(df, series)
    fdr = col("p_value") * col("_n_tests") / col("_rank")
    counts = {
        "_rank": WindowAggregate(SUM, lit(1), CUMULATIVE),
        "_n_tests": WindowAggregate(SUM, lit(1), UNBOUNDED),
    }
    ranked = add_window_aggregates(
        add_window_aggregates(df, series, counts, boundaries),
        series,
        {"_later": WindowAggregate(MIN, fdr, FOLLOWING)},
        boundaries,
    )
    return ranked.select(
        *test_results.columns,
        greatest(least(fdr, "_later"), "p_value").alias("q_value"),
    )

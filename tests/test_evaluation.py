import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import NAN, approx_equal_to, columns, day, feed
from tickloom.operators import alignment, classification, comparison, equity
from tickloom.operators.run_totals import compute_run_totals
from tickloom.operators.significance import add_q_values, binomial_tail_probability
from tickloom.plans.evaluation import model_performance
from tickloom.storage.table import read_table


def make_aligned_run(spark, returns, signals, labels=(), positive_label=None):
    runs_df = alignment.get_latest_runs(
        feed(spark, "model_runs", [(1, "M", "A", positive_label, day(0), None)])
    )
    signals_df = feed(
        spark,
        "model_signals",
        [(i, 1, day(i), signal) for i, signal in enumerate(signals)],
    )
    aligned_df = alignment.build_timelines(
        runs_df,
        alignment.deduplicate_returns(
            feed(
                spark,
                "realized_returns",
                [("A", day(i), r) for i, r in enumerate(returns)],
            )
        ),
        alignment.get_latest_signals(signals_df),
        feed(
            spark,
            "model_labels",
            [(1, day(i), label) for i, label in enumerate(labels)],
        ),
    )
    return spark.createDataFrame(aligned_df.toArrow(), aligned_df.schema)


@pytest.fixture(scope="module")
def example(spark):
    return make_aligned_run(
        spark,
        [0.1, -0.1, 0, 0.1, 0.1, -0.2],
        [1, -1, NAN, 1, 0.5, 0],
        [1, 0, 1, 1, 0, 1],
    )


def test_equity_curves_match_hand_computed_values(example):
    unlagged, lagged = (
        columns(equity.add_equity_curves(example, lag)) for lag in (0, 1)
    )
    assert unlagged["equity_strategy"] == approx_equal_to(
        [1.1, 1.21, 1.21, 1.331, 1.39755, 1.39755]
    )
    assert lagged["equity_strategy"] == approx_equal_to([1, 0.9, 0.9, 0.9, 0.99, 0.891])
    assert unlagged["equity_buy_hold"] == approx_equal_to(
        [1.1, 0.99, 0.99, 1.089, 1.1979, 0.95832]
    )
    assert unlagged["prediction"] == lagged["prediction"] == [1, 0, 0, 1, 1, 0]


def test_classification_report_matches_hand_computed_values(example):
    report = columns(
        classification.to_class_report(
            classification.compute_confusion_counts(example)
        ),
        "report_row",
    )
    assert report["report_row"] == ["0", "1", "macro", "weighted"]
    assert report["precision"] == approx_equal_to([0.333333, 0.666667, 0.5, 0.555556])
    assert report["f1"] == approx_equal_to([0.4, 0.571429, 0.485714, 0.514286])
    assert (report["recall"], report["accuracy"], report["support"]) == (
        [0.5] * 4,
        [0.5] * 4,
        [2, 4, 6, 6],
    )


def test_equity_is_null_for_missing_returns_and_can_go_negative_when_short(spark):
    curves_df = equity.add_equity_curves(
        make_aligned_run(spark, [0.1, None, 0.1, 1.5, NAN], [1, 1, 1, -1])
    )
    assert columns(curves_df)["equity_strategy"] == approx_equal_to(
        [1.1, None, 1.21, -0.605, None]
    )
    assert comparison.summarize_runs(curves_df).first().final_equity_strategy is None


def test_run_labels_override_shared_labels_even_if_all_null(spark):
    summary = comparison.summarize_runs(
        equity.add_strategy_return(make_aligned_run(spark, [0.1, 0.1], [1], [None]))
    ).first()
    assert (summary.n_labeled, summary.accuracy, summary.f1) == (0, None, None)
    assert summary.final_equity_strategy == approx_equal_to(1.1)


def test_supports_zero_as_positive_label(spark):
    aligned_df = make_aligned_run(
        spark, [0.0] * 3, [0, 0, 1], [0, 1, 1], positive_label=0
    )
    summary = comparison.summarize_runs(equity.add_strategy_return(aligned_df)).first()
    assert (summary.precision, summary.recall) == (0.5, 1)


def test_evaluates_unregistered_models_by_name(example):
    submissions = {
        "gappy": alignment.Submission(example.filter("NOT was_filled")),
        "long": alignment.Submission(
            example.withColumn("exposure", lit(1)),
            labels=example.filter("true_label = 0"),
        ),
    }
    market_df = example.select("symbol", "ts", "ret", "true_label")
    with_labels, without_labels = (
        columns(
            comparison.summarize_runs(equity.add_strategy_return(aligned_df)), "model"
        )
        for aligned_df in (
            alignment.align_submissions(df, submissions)
            for df in (market_df, market_df.drop("true_label"))
        )
    )
    assert with_labels["final_equity_strategy"] == approx_equal_to([1.39755, 0.95832])
    assert (
        with_labels["n_labeled"],
        with_labels["accuracy"],
        without_labels["accuracy"],
    ) == ([6, 2], [0.5, 0], [None, 0])


@pytest.mark.parametrize("names", [["BuyHold"], ["MLP", "mlp"], ["ts"]])
def test_pivot_equity_curves_rejects_column_name_collisions(example, names):
    with pytest.raises(ValueError):
        equity.pivot_equity_curves(equity.add_strategy_return(example), names)


def test_rejects_mismatched_return_and_price_timelines(example):
    alignment.validate_timelines_match(example, example)
    with pytest.raises(ValueError, match="no_price"):
        alignment.validate_timelines_match(example, example.filter("ret != 0"))
    with pytest.raises(ValueError, match="no_return"):
        alignment.align_submissions(
            example.filter("ret != 0"),
            {"any": alignment.Submission(example)},
            prices=example,
        )


def test_run_totals_scale_to_billions_of_timeline_rows(spark):
    def ts_expr(day_offset):
        return f"cast(date_add('1900-01-01', int({day_offset})) AS timestamp_ntz) AS ts"

    runs_df = spark.range(50_000).selectExpr(
        "string(id) AS model", "'A' AS symbol", "id AS run_id", "1 AS positive_label"
    )
    returns_df = spark.range(50_001).selectExpr(
        "'A' AS symbol", ts_expr("id"), "if(id % 2 = 0, 0.25D, -0.2D) AS ret"
    )
    signals_df = spark.range(50_000).selectExpr(
        "id AS signal_seq", "id AS run_id", ts_expr("id"), "1D AS exposure"
    )
    totals_df = compute_run_totals(
        runs_df, returns_df, signals_df, feed(spark, "model_labels", [])
    )
    actual = (
        totals_df.groupBy("tp", "fp", "fn", "tn", "final_equity_strategy")
        .count()
        .collect()
    )
    assert sorted(actual) == [
        (0, 1, 25_000, 24_999, 1.25, 25_000),
        (1, 0, 24_999, 25_000, 0.8, 25_000),
    ]


def test_binomial_tail_probability_matches_exact_values(spark):
    cases = [
        *product(range(6), repeat=2),
        (900, 1100),
        (1100, 900),
        (1000, 0),
        (3500, 1500),
        (0, 5000),
        (5000, 0),
    ]
    df = spark.createDataFrame(
        [*cases, (5 * 10**8 + 1, 5 * 10**8)], "heads long, tails long"
    )
    actual = [
        probability
        for (probability,) in df.select(
            binomial_tail_probability(col("heads"), col("tails"))
        ).collect()
    ]
    expected = [
        sum(math.comb(h + t, k) for k in range(t + 1)) / 2 ** (h + t) for h, t in cases
    ]
    assert actual == pytest.approx([*expected, 0.5], rel=1e-11, abs=1e-305)
    assert max(actual) == 1


def test_chunked_q_values_match_benjamini_hochberg(as_if_huge):
    p_values = np.random.default_rng(0).choice(
        [1.0] * 40 + list(np.linspace(0, 1, 80) ** 4), 600
    )
    p_values_df = as_if_huge.createDataFrame(
        list(enumerate(p_values.tolist())), "id long, p_value double"
    )
    fdr_estimates = (
        p_values * len(p_values) / (p_values[:, None] >= p_values).sum(axis=1)
    )
    expected = [fdr_estimates[p_values >= p_value].min() for p_value in p_values]
    assert columns(add_q_values(p_values_df, ["id"]), "id")["q_value"] == pytest.approx(
        expected, rel=1e-14
    )

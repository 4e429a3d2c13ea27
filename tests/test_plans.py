"""Tests for the physical plan properties that job performance at scale depends on."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import make_close_prices
from tickloom.functions.series import SeriesSpec
from tickloom.operators.joins import fan_out_join
from tickloom.plans import cleaning, datasets, evaluation, indicators, rules
from tickloom.sources import inputs


def get_executed_plan(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def operators(plan, name):
    return re.findall(rf"[+:]- {name} .*", plan)


@pytest.mark.parametrize(
    "job",
    [
        indicators.panel_series,
        datasets.standardize,
        rules.ma_window_sweep,
        rules.rule_strategy_summary,
    ],
)
def test_bar_windows_share_one_shuffle_and_sort_without_python_udfs(
    as_if_huge, small_data, job
):
    plan = get_executed_plan(job(as_if_huge, small_data))
    symbol_exchange, bar_exchange = operators(plan, "Exchange")
    assert "ts#" in bar_exchange and "ts#" not in symbol_exchange
    assert len(operators(plan, "Sort")) == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_all_twelve_indicators_use_three_window_operators(spark, small_data):
    assert (
        len(
            operators(get_executed_plan(inputs.indicators(spark, small_data)), "Window")
        )
        == 3
    )


def test_duplicate_deliveries_are_partially_aggregated_before_shuffle(
    as_if_huge, small_data
):
    map_side_plan = get_executed_plan(
        cleaning.dedupe_keep_last(as_if_huge, small_data)
    ).split("Exchange")[-1]
    assert "HashAggregate" in map_side_plan and "partial_max_by" in map_side_plan


def test_trades_are_shuffled_once_after_map_side_deduplication(as_if_huge, small_data):
    plan = get_executed_plan(cleaning.resample_bars(as_if_huge, small_data))
    bar_exchange, trade_exchange = operators(plan, "Exchange")
    assert "bar_size" in bar_exchange and "trade_id" not in trade_exchange
    assert "partial_collect_set" in plan.split("Exchange")[-1] and "Sort" not in plan


def test_unselected_indicators_are_pruned(spark, small_data):
    assert "stddev" not in get_executed_plan(
        indicators.select_indicators(spark, small_data)
    )


@pytest.mark.parametrize(
    "job", [indicators.approx_latest_macd, indicators.indicator_screen]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_data, job):
    assert any(
        "Partial" in limit
        for limit in operators(
            get_executed_plan(job(spark, small_data)), "WindowGroupLimit"
        )
    )


@pytest.mark.parametrize(
    "job",
    [
        cleaning.adjust_prices,
        cleaning.bar_gaps,
        indicators.indicator_screen,
        evaluation.model_summary,
        evaluation.model_agreement,
    ],
)
def test_plan_avoids_cross_joins_and_prunes_long_text_columns(
    as_if_huge, small_data, job
):
    assert not re.search(
        "CartesianProduct|NestedLoop|notes|profile_text",
        get_executed_plan(job(as_if_huge, small_data)),
    )


@pytest.mark.parametrize(
    "job", [evaluation.strategy_equity, evaluation.actual_vs_predicted]
)
def test_timeline_is_shuffled_once_without_forced_hash_join(
    as_if_huge, small_data, job
):
    plan = get_executed_plan(job(as_if_huge, small_data))
    (exchange,) = operators(plan.partition("SortMergeJoin")[0], "Exchange")
    assert "hashpartitioning(run_id" in exchange and "ShuffledHashJoin" not in plan


def test_fan_out_join_splits_only_skewed_symbols_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    runs_df = session.range(3000).selectExpr(
        "id AS run_id", "string(id) AS model", "if(id < 5, 'B', 'A') AS symbol"
    )
    joined_df = fan_out_join(
        runs_df,
        SeriesSpec(("symbol",), ("model",)),
        make_close_prices(session, A=range(9), B=range(9)),
        250,
    )
    partition_sizes = (
        joined_df.groupBy("symbol", spark_partition_id()).count().collect()
    )
    assert [n_rows for symbol, _, n_rows in partition_sizes if symbol == "B"] == [5 * 9]
    assert (
        sum(row["count"] for row in partition_sizes)
        == 3000 * 9
        > 3 * max(row["count"] for row in partition_sizes)
    )

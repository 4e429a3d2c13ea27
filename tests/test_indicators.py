import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, rand

from tests.helpers import (
    NAN,
    assert_same_rows,
    approx_equal_to,
    make_close_prices,
    columns,
    day,
)
from tickloom.functions.periods import time_literal
from tickloom.operators import indicators
from tickloom.operators.indicators import FEATURES, MacdSpans
from tickloom.operators.trade_indicators import add_trade_macd


def random_walk(n_rows, seed=1):
    return 100 * np.exp(np.random.default_rng(seed).normal(0, 0.01, n_rows).cumsum())


def test_indicators_match_hand_computed_values(spark):
    result = columns(
        make_close_prices(spark, A=[100, 110, 99, 99, 108.9, 119.79])
        .transform(indicators.add_simple_return)
        .transform(indicators.add_rolling_mean, 3)
        .transform(indicators.add_moving_average, 3)
        .transform(indicators.add_distance_from_average, "ma3")
        .transform(indicators.add_volatility, 3)
        .transform(indicators.add_rsi, 2)
        .transform(indicators.add_ema, [3])
        .transform(indicators.add_macd, MacdSpans(1, 3, 3))
    )
    assert result["return_1d"] == approx_equal_to([None, 0.1, -0.1, 0, 0.1, 0.1])
    assert result["return_3d_mean"] == approx_equal_to(
        [None, None, None, 0, 0, 0.066667]
    )
    assert result["ma3"] == approx_equal_to(
        [None, None, 103, 102.666667, 102.3, 109.23]
    )
    assert result["dist_ma3"] == approx_equal_to(
        [None, None, -0.038835, -0.035714, 0.064516, 0.096677]
    )
    assert result["volatility_3d"] == approx_equal_to(
        [None, None, None, 0.1, 0.1, 0.057735]
    )
    assert result["rsi"] == approx_equal_to([None, None, 47.619048, 0, None, None])
    assert result["ema3"] == approx_equal_to([100, 105, 102, 100.5, 104.7, 112.245])
    assert result["macd"] == approx_equal_to([0, 5, -3, -1.5, 4.2, 7.545])
    assert result["macd_signal"] == approx_equal_to(
        [0, 2.5, -0.25, -0.875, 1.6625, 4.60375]
    )
    assert result["macd_hist"] == approx_equal_to(
        [0, 2.5, -2.75, -0.625, 2.5375, 2.94125]
    )


def test_standard_indicators_have_expected_warm_up_periods(spark):
    result = columns(
        indicators.add_standard_indicators(make_close_prices(spark, A=random_walk(80)))
    )
    assert [result[name].count(None) for name in FEATURES] == [
        1,
        5,
        20,
        19,
        49,
        19,
        49,
        10,
        14,
        0,
        0,
        0,
    ]
    assert [result[name][0] for name in FEATURES[-3:]] == [0, 0, 0]


def test_ema_matches_pandas_on_long_series(spark):
    prices = pd.Series(random_walk(25_000))
    spans = [1, 2, 9, 26, 200, 5000]
    prices[[700, 3000]] = 1e9, 0
    result = columns(indicators.add_ema(make_close_prices(spark, A=prices), spans))
    for span in spans:
        np.testing.assert_allclose(
            result[f"ema{span}"], prices.ewm(span=span, adjust=False).mean(), rtol=1e-12
        )


@pytest.mark.parametrize("missing", ["NULL", "double('NaN')"])
def test_missing_price_yields_null_and_is_skipped_by_ema(spark, missing):
    with_missing_df = make_close_prices(spark, A=random_walk(2500)).selectExpr(
        "symbol", "ts", f"if(day(ts) % 3 = 1, {missing}, close_price) AS close_price"
    )
    result = indicators.add_standard_indicators(with_missing_df)
    is_present = expr("day(ts) % 3 != 1")
    assert result.where(~is_present).select(*FEATURES).distinct().collect() == [
        (None,) * len(FEATURES)
    ]
    expected_df = indicators.add_macd(with_missing_df.where(is_present))
    assert_same_rows(
        result.where(is_present).select(*expected_df.columns), expected_df, atol=0
    )


def test_moving_average_stays_accurate_after_outlier_for_any_window_size(spark):
    prices = random_walk(1200)
    window_sizes = [1, 2, 16, 17, 20, 99, 437]
    prices[30] = 1e18
    df = make_close_prices(spark, A=prices)
    for size in window_sizes:
        df = indicators.add_moving_average(df, size)
    result = columns(df)
    for size in window_sizes:
        expected = np.lib.stride_tricks.sliding_window_view(prices, size).mean(axis=1)
        assert result[f"ma{size}"][: size - 1] == [None] * (size - 1)
        np.testing.assert_allclose(
            result[f"ma{size}"][size - 1 :], expected, rtol=1e-13
        )


@pytest.mark.parametrize("window", [16, 20, 33, 60, 127])
def test_volatility_is_numerically_stable_for_large_mean(spark, window):
    values = 100_000 + np.random.default_rng(0).normal(0, 5e-5, 150)
    result = columns(
        indicators.add_volatility(
            make_close_prices(spark, A=values), window, "close_price", "volatility"
        )
    )
    expected = np.lib.stride_tricks.sliding_window_view(values, window).std(
        axis=1, ddof=1
    )
    assert result["volatility"][window - 1 :] == pytest.approx(expected, abs=1e-10)


def test_long_window_volatility_stays_accurate_after_outlier_and_nan(spark):
    values = random_walk(1500)
    window_sizes = [33, 99, 437]
    values[[30, 500]] = 1e18, NAN
    df = make_close_prices(spark, A=values)
    for size in window_sizes:
        df = indicators.add_volatility(df, size, "close_price")
    result = columns(df)
    for size in window_sizes:
        expected = np.lib.stride_tricks.sliding_window_view(values, size).std(
            axis=1, ddof=1
        )
        actual = np.array(result[f"volatility_{size}d"], float)
        np.testing.assert_allclose(actual, [*[NAN] * (size - 1), *expected], rtol=1e-12)


@pytest.mark.parametrize("magnitude", [1e-100, -1e120])
def test_ema_is_accurate_across_blocks_at_extreme_magnitudes(spark, magnitude):
    prices = pd.Series(magnitude * random_walk(4000))
    result = columns(indicators.add_ema(make_close_prices(spark, A=prices), [2, 3]))
    for span in (2, 3):
        np.testing.assert_allclose(
            result[f"ema{span}"], prices.ewm(span=span, adjust=False).mean(), rtol=1e-13
        )


def test_ema_impulse_decays_correctly_across_block_boundaries(spark):
    offsets = (900, 1072, 1073, 1074, 1075, 2147, 2148)
    impulses_df = make_close_prices(
        spark,
        **{
            f"at {offset:04d}": [0.0] * offset + [1.0] + [0.0] * 1000
            for offset in offsets
        },
    )
    result = columns(
        indicators.add_ema(impulses_df, [3]).where("ema3 != 0"), ["symbol", "ts"]
    )
    np.testing.assert_allclose(
        result["ema3"], np.tile(0.5 ** np.arange(1, 1002), len(offsets)), rtol=1e-14
    )


def test_macd_is_exactly_zero_for_constant_prices(spark):
    macd_df = indicators.add_macd(make_close_prices(spark, A=[7.1] * 8000)).select(
        *indicators.MACD_COLUMNS
    )
    assert macd_df.distinct().collect() == [(0, 0, 0)]


def test_ema_starts_at_first_non_null_price_and_uses_full_history(spark):
    result = columns(
        indicators.add_ema(make_close_prices(spark, A=[None, 1.0, *[0.0] * 900]), [3])
    )
    assert result["ema3"] == [
        None,
        *(pytest.approx(0.5**lag, rel=1e-9, abs=0) for lag in range(901)),
    ]


@pytest.mark.parametrize(
    "spans", [MacdSpans(), MacdSpans(9, 5000, 9), MacdSpans(1, 3, 1)]
)
def test_trade_macd_carries_ema_state_across_chunks(as_if_huge, spans):
    prices = pd.Series(random_walk(1500))
    trades_df = make_close_prices(as_if_huge, A=prices).selectExpr(
        "symbol", "ts", "0L AS trade_id", "close_price AS price"
    )
    result = columns(add_trade_macd(trades_df, spans))
    expected_macd = (
        prices.ewm(span=spans.fast, adjust=False).mean()
        - prices.ewm(span=spans.slow, adjust=False).mean()
    )
    np.testing.assert_allclose(result["macd"], expected_macd, atol=1e-10)
    np.testing.assert_allclose(
        result["macd_signal"],
        expected_macd.ewm(span=spans.signal, adjust=False).mean(),
        atol=1e-10,
    )


def test_rolling_mean_is_null_while_window_contains_nan(spark):
    df = make_close_prices(spark, A=[NAN if i == 30 else 1 for i in range(70)])
    means = columns(indicators.add_rolling_mean(df, 23, "close_price", "mean"))["mean"]
    assert means == [None] * 22 + [1] * 8 + [None] * 23 + [1] * 17


def test_constant_prices_yield_zero_volatility_and_null_rsi(spark):
    result = columns(
        make_close_prices(spark, A=[7.1] * 70)
        .transform(indicators.add_volatility, 60)
        .transform(indicators.add_rsi)
    )
    assert result["volatility_60d"] == [None] * 60 + [0] * 10
    assert set(result["rsi"]) == {None}


def test_division_by_zero_yields_null(spark):
    prices_df = make_close_prices(spark, A=[1, 0, 0, 2]).transform(
        indicators.add_simple_return
    )
    result = columns(
        indicators.add_distance_from_average(
            indicators.add_moving_average(prices_df, 2), "ma2"
        )
    )
    assert result["return_1d"] == [None, -1, None, None]
    assert result["dist_ma2"] == [None, -1, None, 1]


def test_volatility_keeps_derived_returns_column_only_if_named(spark):
    prices_df = make_close_prices(spark, A=[1, 2, 3, 5])
    assert "return_1d" in indicators.add_volatility(prices_df, 2).columns
    assert indicators.add_volatility(prices_df, 2, returns=None).columns == [
        *prices_df.columns,
        "volatility_2d",
    ]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(0, 1e4, allow_subnormal=False).map(lambda x: round(x, 2)),
        min_size=60,
        max_size=90,
    )
)
def test_indicators_are_independent_of_future_bars_other_symbols_and_row_order(
    spark, prices
):
    baseline_df = indicators.add_standard_indicators(
        make_close_prices(spark, A=prices[:55])
    )
    combined_df = indicators.add_standard_indicators(
        make_close_prices(spark, B=prices[::-1], A=prices).orderBy(rand(1))
    )
    assert_same_rows(
        combined_df.where((col("symbol") == "A") & (col("ts") < time_literal(day(55)))),
        baseline_df,
        atol=0,
    )


def test_select_indicator_columns_drops_only_rows_with_nulls_in_selected_columns(spark):
    df = indicators.add_window_indicators(make_close_prices(spark, A=random_walk(30)))
    assert indicators.select_indicator_columns(df, ["Return_1d", "MA20"]).count() == 11
    assert (
        indicators.select_indicator_columns(df, ["ma50"], drop_incomplete=False).count()
        == 30
    )
    with pytest.raises(KeyError):
        indicators.select_indicator_columns(df, ["absent"])

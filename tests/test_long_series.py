import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from tests.helpers import assert_same_rows, make_close_prices
from tickloom.functions.series import BAR_SERIES, SeriesSpec
from tickloom.operators.joins import salted_lookup_join, build_key_prefilter
from tickloom.operators.long_series import (
    FOLLOWING,
    MAX,
    MIN,
    CUMULATIVE,
    SUM,
    UNBOUNDED,
    WindowAggregate,
    find_chunk_boundaries,
    get_max_boundaries,
    apply_with_lookback,
    add_window_aggregates,
)

SERIES = SeriesSpec(("key",), ("moment", "id"))
N_ROWS = 30_000


def make_skewed_rows(spark):
    """Generate skewed rows: a third share one `key` and `moment`, a third have a null key, and the rest form short series."""
    return spark.range(N_ROWS).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 4000) END AS key",
        "if(id % 3 = 0, 0, pmod(hash(id), 500)) AS moment",
        "id",
        "if(id % 7 = 0, pmod(hash(id), 100), NULL) AS value",
    )


def test_hot_keys_are_split_into_bounded_chunks(as_if_huge):
    df = make_skewed_rows(as_if_huge)
    boundaries = find_chunk_boundaries(df, SERIES)
    (max_chunk_size,) = (
        boundaries.add_piece(df, "piece")
        .groupBy("key", "piece")
        .count()
        .agg(F.max("count"))
        .first()
    )
    n_partitions = int(as_if_huge.conf.get("spark.sql.shuffle.partitions"))
    assert 0 < len(boundaries.positions) <= 1.2 * get_max_boundaries(as_if_huge)
    assert max_chunk_size < N_ROWS / n_partitions


def test_small_and_empty_series_are_not_chunked(spark):
    assert not find_chunk_boundaries(make_skewed_rows(spark), SERIES).positions
    assert not find_chunk_boundaries(make_skewed_rows(spark).limit(0), SERIES).positions


@pytest.mark.parametrize("lookback", [1, 49, 4000])
def test_chunked_lookback_matches_unchunked_window(as_if_huge, lookback):
    def add_lagged_id(df, series):
        return df.withColumn("earlier", lag("id", lookback).over(series.ordered()))

    skewed_df = make_skewed_rows(as_if_huge)
    assert_same_rows(
        apply_with_lookback(skewed_df, SERIES, lookback, add_lagged_id),
        add_lagged_id(skewed_df, SERIES),
    )


def test_chunked_aggregates_match_unchunked_windows(spark, as_if_huge):
    cases = [
        (agg, frame)
        for agg in (SUM, MIN, MAX)
        for frame in (CUMULATIVE, FOLLOWING, UNBOUNDED)
    ]
    aggregates = {
        f"total_{i}": WindowAggregate(agg, col("value"), frame)
        for i, (agg, frame) in enumerate(cases)
    }
    chunked_df, unchunked_df = (
        add_window_aggregates(make_skewed_rows(session), SERIES, aggregates)
        for session in (as_if_huge, spark)
    )
    assert_same_rows(chunked_df, unchunked_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_unsalted_join(as_if_huge, how):
    df = make_skewed_rows(as_if_huge)
    lookup_df = as_if_huge.createDataFrame(
        [("hot", 1), ("2", 2), ("unused", 3)], "key string, found int"
    )
    assert_same_rows(
        salted_lookup_join(df, SERIES, lookup_df, how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(("max_broadcast_keys", "n_kept"), [(2, 2), (1, 6)])
def test_prefilter_matches_exact_keys_only_within_broadcast_limit(
    spark, monkeypatch, max_broadcast_keys, n_kept
):
    monkeypatch.setattr(
        "tickloom.operators.joins.MAX_BROADCAST_KEYS", max_broadcast_keys
    )
    df = make_close_prices(spark, A=range(9), B=range(9))
    prefilter = build_key_prefilter(
        df.filter("symbol = 'A' AND close_price IN (3, 5)"), BAR_SERIES.columns
    )
    assert prefilter(df).count() == n_kept


def test_prefilter_prunes_gap_between_old_and_recent_keys(spark, monkeypatch):
    monkeypatch.setattr("tickloom.operators.joins.MAX_BROADCAST_KEYS", 0)
    df = make_close_prices(spark, A=range(1000))
    assert (
        build_key_prefilter(
            df.filter("close_price IN (3, 997, 999)"), BAR_SERIES.columns
        )(df).count()
        == 4
    )

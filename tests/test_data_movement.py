"""Tests for shuffle volume and driver result size in storage operations and model training."""

import numpy as np
import pytest

from tests.helpers import assert_same_rows, executed
from tickloom.folders import Folder
from tickloom.models.forest import RandomForestEstimator
from tickloom.models.shards import sliced
from tickloom.operators.deliveries import PRICE_COLUMNS
from tickloom.operators.joins import build_key_prefilter
from tickloom.storage.bar_store import BarStore


@pytest.fixture
def folder(as_if_huge, tmp_path):
    return Folder(as_if_huge, str(tmp_path))


def count_shuffled_rows(stages):
    return sum(stage.shuffleWriteRecords() for stage in stages)


def make_daily_bars(spark, n_symbols=40, n_days=300):
    """Generate one bar per symbol per day, starting on 2024-01-01."""
    ts_expr = f"cast(date_add('2024-01-01', int(id / {n_symbols})) AS timestamp_ntz) ts"
    price_exprs = (f"100 + sin(id) {name}" for name in PRICE_COLUMNS)
    df = spark.range(0, n_symbols * n_days, 1, 2)
    return df.selectExpr(
        "id ingest_seq",
        f"string(id % {n_symbols}) symbol",
        ts_expr,
        *price_exprs,
        "id volume",
    )


# Late-arriving rows: the last day for every symbol, plus one early bar.
IS_LATE = "(ingest_seq >= 11960 OR ingest_seq = 45)"


@pytest.fixture
def large_files(monkeypatch):
    monkeypatch.setattr(
        "tickloom.storage.table.MIN_COPIED_FILE_BYTES", 1, raising=False
    )


@pytest.mark.parametrize("max_broadcast_keys", [0, 100])
def test_prefilter_and_complement_cover_each_row_exactly_once(
    spark, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(
        "tickloom.operators.joins.MAX_BROADCAST_KEYS", max_broadcast_keys
    )
    df = make_daily_bars(spark, 2, 100).selectExpr(
        "ingest_seq", "symbol", "if(ingest_seq = 7, NULL, ts) ts"
    )
    prefilter = build_key_prefilter(
        df.filter("ingest_seq IN (7, 20, 150)"), ["symbol", "ts"], by_month=True
    )
    included, excluded = (
        [row.ingest_seq for row in filter_fn(df).collect()]
        for filter_fn in (prefilter, prefilter.rest)
    )
    assert (
        {20, 150} <= set(included)
        and excluded
        and sorted(included + excluded) == list(range(200))
    )


def test_shard_states_are_aggregated_before_collect(spark):
    state = np.random.default_rng(0).random(10_000)
    with sliced(spark.range(600), ["id"], n_slices=1, n_shards=6) as (
        shards,
    ), executed(spark) as stages:
        total = shards.sum(lambda blocks: state * sum(map(len, blocks)))
    np.testing.assert_allclose(total, 600 * state)
    assert sum(stage.resultSize() for stage in stages) < 3 * state.nbytes


def test_merge_copies_unchanged_bars_without_shuffle(folder, large_files):
    bars_df = make_daily_bars(folder.spark)
    store = BarStore(folder)
    store.merge(bars_df.filter(f"NOT {IS_LATE}"))
    corrected_df = bars_df.replace({5000: 50_000}, subset=["ingest_seq", "volume"])
    with executed(folder.spark) as stages:
        store.merge(corrected_df.filter(IS_LATE))
    assert count_shuffled_rows(stages) < 6000
    assert_same_rows(store.read().select(*bars_df.columns), corrected_df)

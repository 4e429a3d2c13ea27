import random
import shutil
from collections import Counter
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise, product
from os.path import basename
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnotnull

from tests.helpers import (
    assert_same_rows,
    make_close_prices,
    columns,
    day,
    make_bar_deliveries,
    feed,
)
from tickloom.folders import Folder, get_shared_folder
from tickloom.operators.deliveries import get_latest_bars
from tickloom.plans import cleaning, upkeep
from tickloom.plans.indicators_sql import INDICATOR_SET
from tickloom.storage.adjusted_store import AdjustedBarStore
from tickloom.storage.bar_store import BarStore
from tickloom.storage.partitioning import (
    BUCKETS_SETTING,
    BY_YEAR,
    BY_YEAR_AND_SYMBOL,
    PERIOD_SETTING,
    Partitioning,
)
from tickloom.storage.signal_store import SignalStore
from tickloom.storage.table import Table, read_table, write_table


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


def entries(spark, values):
    rows_sql = ", ".join(
        f"({key}, int({'NULL' if value is None else value}))"
        for key, value in values.items()
    )
    return spark.sql(f"SELECT * FROM VALUES {rows_sql} AS t(key, value)").coalesce(1)


def bars(spark, symbols, days, first_seq):
    keys = enumerate(product(symbols, days), first_seq)
    return feed(
        spark,
        "daily_bars",
        [(i, 0, day(0), s, day(n), *[100.0 + i % 7] * 4, 1) for i, (s, n) in keys],
    )


@contextmanager
def unreadable(paths):
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path in original_contents:
        path.write_bytes(
            b"unreadable"
        )  # Deliberately corrupt the file so that any read fails.
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def files_without_symbol(paths, symbol):
    return [
        path
        for path in paths
        if symbol not in pq.ParquetFile(path).read()["symbol"].to_pylist()
    ]


def test_upserts_and_deletes_match_dict_semantics_and_read_without_join(spark, folder):
    rng, expected = random.Random(3), {}
    for size, values in (
        (900, [None, 1, 2]),
        (5, [None, 3]),
        (900, [None, 4]),
        (903, [None]),
        (2, [5]),
    ):
        changes = {key: rng.choice(values) for key in rng.sample(range(903), size)}
        table = Table(folder, ["key"], partitioning=Partitioning(hashed="key"))
        assert (
            table.upsert(entries(spark, changes), keep=isnotnull("value")).count()
            == size
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        stored_df = read_table(spark, folder.path)
        assert sorted(stored_df.collect()) == sorted(expected.items())
        assert "Join" not in stored_df._jdf.queryExecution().executedPlan().toString()


def test_upsert_does_not_read_or_rewrite_unaffected_partitions(spark, folder, tmp_path):
    table = Table(folder, ["symbol", "ts"], partitioning=BY_YEAR)
    prices_df = make_close_prices(spark, A=range(900))
    table.upsert(prices_df.filter("close_price < 800"))
    with unreadable(tmp_path.glob("*/rows/partition=202[45]*/*.parquet")):
        table.upsert(
            table.with_stored(prices_df.filter("close_price >= 790")).drop("stored")
        )
    assert [path.name for path in tmp_path.glob("00000002/rows/partition=*")] == [
        "partition=20260101T0000"
    ]
    assert_same_rows(read_table(spark, tmp_path), prices_df)


def test_table_keeps_partitioning_from_first_write(spark, tmp_path):
    for n_buckets, value in ((3, 1), (5, 2)):
        session = spark.newSession()
        session.conf.set(BUCKETS_SETTING, n_buckets)
        table = Table(
            Folder(session, str(tmp_path)),
            ["key"],
            partitioning=Partitioning(hashed="key"),
        )
        table.upsert(entries(session, dict.fromkeys(range(50), value)))
    assert len(table.read().inputFiles()) == 3 and table.read().groupBy(
        "value"
    ).count().collect() == [(2, 50)]
    assert table.unused_folders() == [str(tmp_path / "00000001")]


def test_new_table_partitioning_scales_with_session_config(spark):
    session = spark.newSession()
    assert BY_YEAR_AND_SYMBOL.as_set_in(session) == BY_YEAR_AND_SYMBOL
    session.conf.set("spark.sql.shuffle.partitions", 20_000)
    assert BY_YEAR.as_set_in(session).period == "1d"
    assert BY_YEAR_AND_SYMBOL.as_set_in(session) == Partitioning("1mo", "symbol", 160)
    session.conf.set(PERIOD_SETTING, "1wk")
    assert [
        spec.as_set_in(session).period for spec in (BY_YEAR, Partitioning(hashed="key"))
    ] == ["1wk", None]


def test_labeled_write_is_idempotent_after_later_writes(spark, folder):
    for key, label in enumerate(["first", "second", "third"]):
        Table(folder).append(entries(spark, {key: 0}), label)
    assert Table(folder).append(entries(spark, {9: 9}), "first").collect() == [(0, 0)]
    assert sorted(Table(folder).read().collect()) == [(0, 0), (1, 0), (2, 0)]
    assert Table(folder).unused_folders() == [] and not Table(folder).has_label(None)


def test_uncommitted_write_is_neither_read_nor_deleted(spark, folder, tmp_path):
    snapshot_df = write_table(folder, entries(spark, {1: 1}))
    entries(spark, {2: 2}).write.parquet(str(tmp_path / "00000002"))
    (tmp_path / "00000002.json").write_text('{"schema": [')
    assert Table(folder).read().collect() == [(1, 1)]

    write_table(folder, entries(spark, {3: 3}))
    assert (Table(folder).read().collect(), snapshot_df.count()) == ([(3, 3)], 1)
    assert Table(folder).unused_folders() == [
        str(tmp_path / "00000001"),
        str(tmp_path / "00000002"),
    ]


def test_table_works_after_unused_folders_are_removed(spark, folder, tmp_path):
    table = Table(folder / "full", ["key"])
    for value in (1, 2):
        table.upsert(entries(spark, {0: value}), f"step {value}")
    unused_paths = table.unused_folders()
    shutil.copytree(
        table.folder.path,
        tmp_path / "lean",
        ignore=shutil.ignore_patterns(*map(basename, unused_paths)),
    )
    vacuumed_table = Table(folder / "lean", ["key"])
    assert (
        len(unused_paths) == 1
        and vacuumed_table.upsert(entries(spark, {0: 1}), "step 1").isEmpty()
    )
    vacuumed_table.upsert(entries(spark, {1: 3}))
    assert sorted(vacuumed_table.read().collect()) == [(0, 2), (1, 3)]


def test_full_overwrite_table_cannot_be_upserted(spark, folder):
    write_table(folder, entries(spark, {1: 1}))
    with pytest.raises(ValueError, match="written whole"):
        Table(folder, ["key"])


def test_missing_table_reads_as_empty_only_with_known_schema(folder):
    assert Table(folder, schema="key int").read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Table(folder).read()


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
    )
    assert get_shared_folder(configured_session).path == "/shared"
    with pytest.raises(RuntimeError):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_bar_merge_writes_only_changed_rows(spark, folder):
    deliveries_df = make_bar_deliveries(
        spark, [(0, 1.0), (1, 1.0), (0, 2.0), (1, 3.0), (2, 4.0)]
    )
    store = BarStore(folder)
    store.merge(deliveries_df.filter("ingest_seq IN (1, 2)"))
    assert store.merge(deliveries_df).count() == 2
    assert store.merge(deliveries_df).count() == 0
    stored = columns(store.read())
    assert (stored["close_price"], stored["outcome"]) == (
        [2, 3, 4],
        ["kept", "updated", "inserted"],
    )


def test_adjusted_store_merge_is_order_independent_and_writes_only_changes(
    spark, folder
):
    deliveries_df = make_bar_deliveries(
        spark, [(0, 10.0), (1, 10.0), (3, 8.0), (1, 20.0), (4, 8.0)]
    )
    actions_df = feed(spark, "corporate_actions", [(0, "A", day(2), 2.0, None)])
    for name, order, expected_counts in (
        ("forwards", [2, 3, 4, 3], [3, 2, 1, 0]),
        ("backwards", [4, 3, 2], [3, 2, 1]),
    ):
        store = AdjustedBarStore(folder / name, actions_df)
        store.merge(deliveries_df.filter("ingest_seq < 2"))
        assert [
            store.merge(deliveries_df.filter(f"ingest_seq = {seq}")).count()
            for seq in order
        ] == expected_counts
        stored = columns(store.read())
        assert stored["close_price"] == pytest.approx([9, 18, 8, 8])
        assert stored["outcome"] == ["restated", "updated", "inserted", "inserted"]


def test_refresh_restates_history_on_corporate_action_without_new_bars(spark, tmp_path):
    bars(spark, "A", range(3), 0).write.parquet(str(tmp_path / "daily_bars.parquet"))
    for action_id, ratio in enumerate([2.0, 4.0]):
        action_df = feed(
            spark, "corporate_actions", [(action_id, "A", day(2), None, ratio)]
        )
        action_df.write.mode("append").parquet(
            str(tmp_path / "corporate_actions.parquet")
        )
        stored = columns(
            upkeep.refresh_adjusted_store(spark, tmp_path, tmp_path / "out")
        )
        assert stored["adjustment"] == [1 / ratio, 1 / ratio, 1]


def test_run_without_signals_supersedes_older_runs_even_if_they_arrive_late(
    spark, folder
):
    runs_df = feed(
        spark,
        "model_runs",
        [
            (i, name, "A", 1, day(0), None)
            for i, name in enumerate(["M", "M", "M", "m"])
        ],
    )
    signals_df = feed(
        spark,
        "model_signals",
        [(run_id, run_id, day(run_id), None) for run_id in (0, 1, 3)],
    )
    store = SignalStore(folder)
    for run_ids in ([0, 3], [2], [1]):
        store.register(runs_df.filter(col("run_id").isin(run_ids)), signals_df)
    assert store.fetch("M").isEmpty()
    assert store.fetch("m").collect() == [("m", "A", day(3), 3, 0)]
    with pytest.raises(KeyError):
        store.fetch("M ")


def test_sorted_bar_files_have_disjoint_symbol_ranges(spark, medium_data, tmp_path):
    n_bars = cleaning.sort_bars(spark, medium_data, tmp_path, n_files=5).count()
    symbols_by_file = {
        path.name: pq.read_table(path)["symbol"].to_pylist()
        for path in sorted(tmp_path.glob("bars/*/*.parquet"))
    }
    max_series_length = max(
        max(Counter(symbols).values()) for symbols in symbols_by_file.values()
    )
    assert (
        len(symbols_by_file) == 5
        and max(map(len, symbols_by_file.values())) < n_bars / 5 + max_series_length
    )
    assert all(
        max(previous) < min(current)
        for previous, current in pairwise(symbols_by_file.values())
    )
    file_stats = (
        read_table(spark, tmp_path / "files")
        .select("file", "n_rows", "first_symbol", "last_symbol")
        .collect()
    )
    assert sorted(file_stats) == [
        (name, len(symbols), symbols[0], symbols[-1])
        for name, symbols in symbols_by_file.items()
    ]

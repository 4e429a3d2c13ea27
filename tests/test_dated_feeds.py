"""Tests that date-partitioned feeds return the same rows while scanning fewer files."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, nvl

from tests.helpers import columns, day, make_bar_deliveries, feed
from tickloom.sources import feeds
from tickloom.sources.feeds import append_by_date, backfill_by_date
from tickloom.streaming.bars import stream_bar_upsert


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with adaptive query execution disabled and untruncated plan metadata."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


def get_scan_info(df, feed_name):
    """Execute `df` and return the partition filters and the number of files read by the feed's scan."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    (scan,) = (
        leaves.apply(i)
        for i in range(leaves.size())
        if f"{feed_name}.parquet" in leaves.apply(i).toString()
    )
    return (
        re.search(r"PartitionFilters: \[(.*?)\]", scan.toString())[1],
        scan.metrics().apply("numFiles").value(),
    )


def count_parquet_files(data_dir, pattern):
    return len(list(Path(data_dir).glob(f"{pattern}/*.parquet")))


def corrupt_files(data_dir, pattern):
    paths = list(data_dir.glob(f"{pattern}/*.parquet"))
    assert paths
    for path in paths:
        path.write_bytes(
            b"unreadable"
        )  # Deliberately invalid Parquet, so any read of this file fails.


def test_backfill_compares_only_changed_partitions(session, tmp_path, monkeypatch):
    deliveries = make_bar_deliveries(
        session, [(-800, 1.0), (-400, 2.0), (-399, None), (0, 3.0)]
    )
    backfill_by_date(deliveries, tmp_path, "daily_bars")
    appended_dfs = []
    monkeypatch.setattr(feeds, "append_by_date", lambda df, *_: appended_dfs.append(df))
    backfill_by_date(deliveries, tmp_path, "daily_bars")
    assert not appended_dfs
    backfill_by_date(
        deliveries.withColumn("close_price", nvl("close_price", lit(5.0))),
        tmp_path,
        "daily_bars",
    )
    assert (
        get_scan_info(appended_dfs[0], "daily_bars")[1]
        == count_parquet_files(tmp_path, "*/ts_year=2022")
        < count_parquet_files(tmp_path, "*/*")
    )
    assert columns(appended_dfs[0])["close_price"] == [5.0]

"""Streaming jobs must match the batch result regardless of micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.helpers import columns, day, make_feed_table, get_reference_sql
from tickloom.cli import find_jobs
from tickloom.plans.cleaning_sql import INGEST_BAR_FILES
from tickloom.sources.inputs_sql import TRADES_CTE
from tickloom.storage.table import Table, read_table
from tickloom.streaming.bars import stream_bar_upsert
from tickloom.streaming.indicators import stream_trend_markers

STREAMING_JOBS = {
    name: job
    for name, job in find_jobs().items()
    if name.startswith("stream_") and get_reference_sql(job)
}

SIDE_TABLES = {
    "stream_file_ingest": ("bars", INGEST_BAR_FILES),
    "stream_tick_bars": (
        "late_trades",
        f"WITH {TRADES_CTE} SELECT * EXCLUDE (n) FROM trades WHERE received_at > ts + INTERVAL 10 MINUTE",
    ),
}


def write_bar_file(data_dir, first_seq, closes_by_day):
    rows = [
        (first_seq + i, 0, day(0), "A", day(i), c, c, c, c, 1)
        for i, c in closes_by_day.items()
    ]
    (data_dir / "daily_bars.parquet").mkdir(exist_ok=True)
    pq.write_table(make_feed_table("daily_bars", rows), data_dir / "arriving")
    (data_dir / "arriving").rename(
        data_dir / "daily_bars.parquet" / f"{first_seq}.parquet"
    )


def test_correction_retracts_invalidated_markers(spark, tmp_path):
    def collect_markers():
        result = columns(stream_trend_markers(spark, tmp_path, tmp_path / "out"))
        return list(zip(result["ts"], result["side"]))

    write_bar_file(tmp_path, 0, {i: 99.0 if i == 55 else 10.0 for i in range(60)})
    assert collect_markers() == [(day(55), "buy")]
    write_bar_file(tmp_path, 1000, dict.fromkeys(range(60, 80), 10.0))
    assert collect_markers() == [(day(55), "buy"), (day(75), "sell")]
    write_bar_file(tmp_path, 2000, {55: 10.0})
    assert collect_markers() == []


def test_stream_with_trigger_interval_ingests_new_files_until_stopped(spark, tmp_path):
    def wait_for_commit(version):
        deadline = time.monotonic() + 120
        while not (tmp_path / "out" / "bars" / f"{version:08d}.json").exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    write_bar_file(tmp_path, 0, {0: 1.0})
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_bar_upsert,
            spark,
            tmp_path,
            tmp_path / "out",
            every="100 milliseconds",
        )
        try:
            wait_for_commit(version=1)
            write_bar_file(tmp_path, 1000, {0: 2.0, 1: 3.0})
            wait_for_commit(version=2)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert columns(future.result())["close_price"] == [2, 3]

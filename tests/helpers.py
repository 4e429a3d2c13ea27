"""Helpers for building small test tables and comparing results."""

import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tickloom.sources.feeds import SCHEMAS

NAN = float("nan")

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset):
    """Return midnight `offset` days after Monday 2024-01-01."""
    return datetime(2024, 1, 1) + timedelta(days=offset)


def make_arrow_table(schema, rows):
    fields = [field.split() for field in schema.split(", ")]
    arrays = {
        name: pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    return pa.table(arrays)


def make_feed_table(name, rows):
    return make_arrow_table(SCHEMAS[name], rows)


def feed(spark, name, rows):
    return spark.createDataFrame(make_feed_table(name, rows), SCHEMAS[name])


def make_bar_deliveries(spark, days_and_closes):
    """Build `daily_bars` deliveries for symbol A, in arrival order."""
    rows = [
        (i, 0, day(0), "A", day(n), 1.0, 1.0, 1.0, close, 1)
        for i, (n, close) in enumerate(days_and_closes)
    ]
    return feed(spark, "daily_bars", rows)


def make_close_prices(spark, **prices_by_symbol):
    schema = "symbol string, ts timestamp_ntz, close_price double"
    rows = [
        (symbol, day(i), price)
        for symbol, prices in prices_by_symbol.items()
        for i, price in enumerate(prices)
    ]
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def approx_equal_to(expected):
    return pytest.approx(expected, abs=1e-6)


def submit_selected_checks(request, check):
    """Submit `check(name)` to a thread pool for each selected test that uses the calling fixture.

    Jobs on small tables leave most cores idle, so this is several times faster than running the tests sequentially.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(check, name) for name in names}
    pool.shutdown(cancel_futures=True)


def get_reference_sql(job):
    """Return the job's DuckDB reference query from its companion `_sql` module, or None if it has none."""
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def columns(df, order_by="ts"):
    """Collect a small DataFrame into a dict of column lists, sorted by `order_by`."""
    keys = [order_by] if isinstance(order_by, str) else order_by
    return df.toArrow().sort_by([(key, "ascending") for key in keys]).to_pydict()


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the feeds in `data_dir` and return an Arrow table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return pa.table(connection.sql(statement))


def _is_inexact(dtype):
    return pa.types.is_floating(dtype) or pa.types.is_list(dtype)


def assert_same_rows(actual, expected, atol=1e-9):
    """Assert that two DataFrames or Arrow tables have the same columns, types and rows, ignoring row order.

    Rows are aligned by sorting on the non-float, non-list columns, so these must form a unique key.
    """
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not _is_inexact(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        if _is_inexact(actual_col.type):
            assert pc.is_null(actual_col).equals(pc.is_null(expected_col)), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-10,
                atol=atol,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


@contextmanager
def executed(spark):
    """Yield a list that is populated on exit with the metrics of every Spark stage run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages.extend(
        store.lastStageAttempt(stage_id)
        for stage_id in sorted(stage_ids)
        if tracker.getStageInfo(stage_id)
    )

import os
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.helpers import columns, day
from tickloom.folders import Folder
from tickloom.plans.cleaning_sql import ADJUST_PRICES, INGEST_BAR_FILES, RESAMPLE_BARS
from tickloom.storage.snapshots import remembered


def list_data_files(cache_dir):
    return sorted(cache_dir.glob("*/*/*.parquet"))


def count_snapshots(cache_dir):
    return sum(path.name != "values" for path in cache_dir.iterdir())


def test_value_cache_tolerates_concurrent_writers(spark, tmp_path):
    get_or_compute = partial(remembered, Folder(spark, str(tmp_path)), "identity")
    assert get_or_compute(lambda: get_or_compute(lambda: "first")) == "first"
    assert get_or_compute(lambda: "second") == "first"
    assert (
        get_or_compute(lambda: "forced", force_refresh=True)
        == get_or_compute(lambda: "third")
        == "forced"
    )

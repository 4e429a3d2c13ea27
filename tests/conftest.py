import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from tickloom.folders import Folder
from tickloom.operators.long_series import LONG_SERIES_ROWS_CONF
from tickloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to verify that results don't depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "2",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def as_if_huge(spark):
    """Return a session that splits series longer than a few dozen rows and disables automatic broadcast joins."""
    session = spark.newSession()
    session.conf.set(LONG_SERIES_ROWS_CONF, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


class WriteFailureInjector:
    """Fails each of a job's writes once, after the data is written but before it is published."""

    MESSAGE = "stopped by the test"

    def __init__(self):
        self._watched, self._failed_last_time = [], set()

    def before_publishing(self, path):
        if path in self._failed_last_time:
            self._failed_last_time.remove(path)
        elif path.startswith(tuple(self._watched)):
            self._failed_last_time.add(path)
            raise InterruptedError(self.MESSAGE)

    def run_until_done(self, out_dir, job):
        """Retry the job until it succeeds. Return its result and the number of injected failures."""
        self._watched.append(f"{out_dir}/")
        for n_failures in range(50):
            try:
                result = job()
            except (InterruptedError, StreamingQueryException) as error:
                assert self.MESSAGE in str(error)
            else:
                self._watched.remove(f"{out_dir}/")
                return result, n_failures
        raise AssertionError("the job makes no progress between stops")


@pytest.fixture(scope="module")
def stops():
    injector = WriteFailureInjector()
    original_publish = Folder.publish

    def publish_or_fail(folder, version, description):
        injector.before_publishing(folder.path)
        original_publish(folder, version, description)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish", publish_or_fail)
        yield injector

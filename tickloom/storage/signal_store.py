"""Signal storage for named models. Registering a name again fully replaces its signals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from tickloom.folders import Folder, materialize
from tickloom.functions.series import RUN_SERIES, TIMELINE_SERIES
from tickloom.operators.alignment import (
    get_latest_runs,
    get_latest_signals,
    filter_by_model,
)
from tickloom.operators.joins import salted_lookup_join
from tickloom.storage.partitioning import BY_SYMBOL
from tickloom.storage.table import Table, is_newer_than_stored


class SignalStore:
    """Stores one row per model, symbol and timestamp, from the run with the highest `run_id`."""

    def __init__(self, folder: Folder) -> None:
        # Runs are stored separately because a run without signals must still supersede older runs.
        self._runs = Table(
            folder / "runs",
            RUN_SERIES.keys,
            "model string, symbol string, run_id bigint",
            BY_SYMBOL,
        )
        self._signals = Table(
            folder / "signals", RUN_SERIES.keys, partitioning=BY_SYMBOL
        )

    def read(self) -> DataFrame:
        """Return all signals. A null `exposure` is stored as 0."""
        return self._signals.read()

    def fetch(self, model: str) -> DataFrame:
        """Return the signals for an exact model name, raising `KeyError` if it was never registered."""
        filter_by_model(self._runs.read(), model)
        return self.read().filter(col("model") == model)

    def register(self, model_runs: DataFrame, model_signals: DataFrame) -> None:
        """Upsert the signals of runs that are newer than the stored ones. Idempotent and order-independent."""
        self._record_runs()
        incoming_runs = self._runs.with_stored(get_latest_runs(model_runs))
        newer_runs = materialize(
            incoming_runs.filter(is_newer_than_stored("run_id")).select(
                *RUN_SERIES.keys, "run_id"
            )
        )
        if self._runs.exists and newer_runs.isEmpty():
            return
        signals = salted_lookup_join(
            get_latest_signals(model_signals), TIMELINE_SERIES, newer_runs, "inner"
        ).select(
            *RUN_SERIES.columns,
            "run_id",
            coalesce("exposure", lit(0.0)).alias("exposure"),
        )
        # Each run adds a tombstone row (null `ts`), which deletes the older run even if the new one has no signals.
        self._signals.upsert(
            signals.unionByName(newer_runs, allowMissingColumns=True),
            keep=isnotnull("ts"),
        )
        self._record_runs()

    def _record_runs(self) -> None:
        """Record the runs from the last signals write if still pending, as a job may stop between the two writes."""
        if self._signals.exists and not self._runs.has_label(self._signals.version):
            runs = (
                self._signals.batch()
                .filter(isnull("ts"))
                .select(*RUN_SERIES.keys, "run_id")
            )
            self._runs.upsert(runs, self._signals.version)

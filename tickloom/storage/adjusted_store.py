"""Stored adjusted price history, restated when new or corrected bars change the effect of a corporate action.

One adjustment factor per action is stored alongside the bars, with its reference close. The factors that change can
be identified from the incoming batch alone, so only the affected symbols' earlier bars are read and restated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tickloom.folders import Folder, materialize
from tickloom.functions.series import BAR_SERIES
from tickloom.operators.adjustment import (
    apply_factors,
    closes_near,
    latest_notices,
    update_factors,
)
from tickloom.operators.deliveries import BAR_COLUMNS, OHLCV_COLUMNS, get_latest_bars
from tickloom.storage.partitioning import BARS_PER_TASK, BY_YEAR_AND_SYMBOL
from tickloom.storage.table import Table, is_newer_than_stored, write_table

# Relative adjustment changes within this tolerance are treated as rounding error.
RESTATEMENT_TOLERANCE = 1e-9

_UNADJUSTED_COLUMNS = (*BAR_SERIES.columns, "delivered", "first_build")


class AdjustedBarStore:
    """Daily bars adjusted for corporate `actions`, updated incrementally to match a full recompute.

    Adjustments are always computed from the raw bar stored in `delivered`, so no action can be applied twice.
    """

    def __init__(self, folder: Folder, actions: DataFrame) -> None:
        self._table = Table(folder, BAR_SERIES.columns, partitioning=BY_YEAR_AND_SYMBOL)
        self._notices = latest_notices(actions)

    def read(self) -> DataFrame:
        """Return the bars with their `first_adjustment` from the initial load and their `outcome` since then.

        The outcome is `inserted`, `updated` (by a later delivery), `restated` (by a corporate action) or `kept`.
        """
        initial = col("first_build")
        adjustment_diff = F.abs(col("adjustment") - initial["adjustment"])
        outcome = (
            when(initial.isNull(), "inserted")
            .when(col("delivered.ingest_seq") != initial["ingest_seq"], "updated")
            .when(
                adjustment_diff > RESTATEMENT_TOLERANCE * initial["adjustment"],
                "restated",
            )
            .otherwise("kept")
        )
        audit_columns = [
            initial["adjustment"].alias("first_adjustment"),
            outcome.alias("outcome"),
        ]
        return self._table.read().select(*BAR_COLUMNS, "adjustment", *audit_columns)

    def factors(self) -> DataFrame:
        """Return the adjustment factors applied to the stored bars. See `adjustment.update_factors` for the schema."""
        return Table(self._factor_folder(self._table.version)).read()

    def merge(self, deliveries: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert deliveries and return the changed rows. Deliveries may be out of order or replayed.

        Also applies corporate actions added, corrected or withdrawn since the last merge. New and restated bars are
        committed atomically, so readers never see one without the other. The first merge is the initial load.
        The merge is skipped if its `label` has already been committed.
        """
        if self._table.has_label(label):
            return self._table.batch(label)
        bars = get_latest_bars(deliveries).select(
            *BAR_SERIES.columns, struct("ingest_seq", *OHLCV_COLUMNS).alias("delivered")
        )
        changed_bars = (
            self._changes(bars)
            if self._table.exists
            else self._first_build(bars, deliveries)
        )
        upserts = changed_bars.select(
            *BAR_COLUMNS, "adjustment", "delivered", "first_build"
        )
        return self._table.upsert(upserts, label, is_dealt=True)

    def _first_build(self, bars: DataFrame, deliveries: DataFrame) -> DataFrame:
        factors = self._store_factors(
            self._notices, closes_near(self._notices, deliveries)
        )
        adjusted = self._adjusted(bars, factors, deliveries.count())
        return adjusted.withColumn("first_build", struct("ingest_seq", "adjustment"))

    def _changes(self, bars: DataFrame) -> DataFrame:
        newer_bars = self._table.with_stored(bars).filter(
            is_newer_than_stored("delivered.ingest_seq")
        )
        upserts = materialize(
            newer_bars.select(*BAR_SERIES.columns, "delivered", "stored.first_build")
        )
        old_factors = self.factors()

        # Only new corporate actions need their reference close looked up in the stored bars.
        new_action_symbols = (
            self._notices.join(old_factors, list(BAR_SERIES.columns), "left_anti")
            .select("symbol")
            .distinct()
        )
        notices = self._notices.join(
            old_factors.select(*BAR_SERIES.columns, "last_bar", "in_effect"),
            list(BAR_SERIES.columns),
            "left",
        )
        reference_bars = upserts.union(
            self._history(new_action_symbols).select(*_UNADJUSTED_COLUMNS)
        )
        new_factors = self._store_factors(
            notices, reference_bars.select(*BAR_SERIES.columns, "delivered.*")
        )

        ex_dates = materialize(_get_last_changed_ex_dates(old_factors, new_factors))
        candidate_bars = self._table.read_near(ex_dates, BAR_SERIES.keys)
        affected_bars = candidate_bars.join(ex_dates, "symbol").filter(
            col("ts") < col("ex_date")
        )
        bars_to_restate = affected_bars.join(
            upserts, list(BAR_SERIES.columns), "left_anti"
        ).select(*_UNADJUSTED_COLUMNS)
        return self._adjusted(
            upserts.union(bars_to_restate),
            new_factors,
            upserts.select().union(candidate_bars.select()).count(),
        )

    def _history(self, symbols: DataFrame) -> DataFrame:
        return self._table.read_near(symbols, BAR_SERIES.keys).join(symbols, "symbol")

    def _adjusted(
        self, bars: DataFrame, factors: DataFrame, max_bars: int
    ) -> DataFrame:
        return apply_factors(
            bars.select("*", "delivered.*"),
            factors,
            self._table.task_count(max_bars / BARS_PER_TASK),
        )

    def _store_factors(self, notices: DataFrame, closes: DataFrame) -> DataFrame:
        """Write factors under the next table version, so they take effect atomically with the bars that use them."""
        return write_table(
            self._factor_folder(self._table.next_version),
            update_factors(notices, closes),
        )

    def _factor_folder(self, version: str) -> Folder:
        return self._table.folder / "factors" / version


def _get_last_changed_ex_dates(
    old_factors: DataFrame, new_factors: DataFrame
) -> DataFrame:
    """Return the latest `ex_date` with a changed factor for each symbol. Missing factors default to 1."""
    old, new = (
        df.select(*BAR_SERIES.columns, col("factor").alias(alias))
        for df, alias in ((old_factors, "old"), (new_factors, "new"))
    )
    joined = old.join(new, list(BAR_SERIES.columns), "full").fillna(1.0, ["old", "new"])
    return (
        joined.filter(col("old") != col("new"))
        .groupBy("symbol")
        .agg(F.max("ts").alias("ex_date"))
    )

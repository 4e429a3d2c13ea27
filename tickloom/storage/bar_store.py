"""The daily bars table, updated incrementally by upserting deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from tickloom.folders import Folder
from tickloom.functions.series import BAR_SERIES
from tickloom.operators.deliveries import BAR_COLUMNS, BAR_SCHEMA, get_latest_bars
from tickloom.storage.partitioning import BY_YEAR
from tickloom.storage.table import Table, is_newer_than_stored


class BarStore:
    """Daily bars keyed by symbol and timestamp, keeping the complete delivery with the highest `ingest_seq`.

    Each row's `outcome` is relative to the initial load: `kept`, `updated` or `inserted`.
    """

    def __init__(self, folder: Folder) -> None:
        self._table = Table(
            folder,
            BAR_SERIES.columns,
            f"{BAR_SCHEMA}, ingest_seq bigint, outcome string",
            BY_YEAR,
        )

    def read(self) -> DataFrame:
        """Return the bars as of the last committed merge."""
        return self._table.read()

    def merge(self, deliveries: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert deliveries and return the changed bars. Deliveries may be out of order or replayed.

        The first merge is the initial load. The merge is skipped if its `label` has already been committed.
        """
        is_new = isnull("stored") | (col("stored.outcome") == "inserted")
        outcome = (
            when(is_new, "inserted").otherwise("updated")
            if self._table.exists
            else lit("kept")
        )
        upserts = self._table.with_stored(get_latest_bars(deliveries)).filter(
            is_newer_than_stored("ingest_seq")
        )
        return self._table.upsert(
            upserts.select(*BAR_COLUMNS, "ingest_seq", outcome.alias("outcome")), label
        )

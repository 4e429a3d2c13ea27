"""Partitioning and ordering of a table's rows into series, and the window specs over them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Window, WindowSpec
from pyspark.sql.functions import desc


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return f"`{column.replace('`', '``')}`"


@dataclass(frozen=True)
class SeriesSpec:
    """Defines series partitioned by `keys` and sorted by `order`, which must be unique within each series."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row."""
        return self.keys + self.order

    def split_by(self, column: str) -> SeriesSpec:
        """Return a spec with `column` added to the partition keys."""
        return SeriesSpec((*self.keys, column), self.order)

    def whole(self) -> WindowSpec:
        """Return a window over the entire series. It is ordered so that Spark evaluates it with the other frames."""
        return self.ordered().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def ordered(self) -> WindowSpec:
        """Return a window in ascending order, for `lag`, `lead` and `row_number`."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def newest_first(self) -> WindowSpec:
        """Return a window in descending order."""
        return Window.partitionBy(*self.keys).orderBy(
            *(desc(column) for column in self.order)
        )

    def so_far(self) -> WindowSpec:
        """Return an expanding window up to and including the current row."""
        return self.ordered().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def before(self) -> WindowSpec:
        """Return a window over all preceding rows."""
        return self.ordered().rowsBetween(Window.unboundedPreceding, -1)

    def after(self) -> WindowSpec:
        """Return a window over all following rows, reversed because an unbounded following frame takes quadratic time."""
        return self.newest_first().rowsBetween(Window.unboundedPreceding, -1)

    def over(self, frame: str = "") -> str:
        """Return the SQL `OVER` clause for the ordered series, with an optional frame."""
        partition = (
            f"PARTITION BY {', '.join(map(quoted, self.keys))}" if self.keys else ""
        )
        return (
            f"OVER ({partition} ORDER BY {', '.join(map(quoted, self.order))} {frame})"
        )


BAR_SERIES = SeriesSpec(("symbol",), ("ts",))
TRADE_SERIES = SeriesSpec(("symbol",), ("ts", "trade_id"))
RUN_SERIES = SeriesSpec(("model", "symbol"), ("ts",))
TIMELINE_SERIES = SeriesSpec(("run_id",), ("ts",))

"""Rolling statistics over named columns. Windows are row-based, not time-based, and end at the current row.

Each statistic is null until its window is full of non-null values; by default Spark would aggregate a partial window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tickloom.functions.series import SeriesSpec, quoted
from tickloom.validation import require_positive

# Spark recomputes a sliding frame for every row, which is only cheap up to about this length.
_SHORT_WINDOW_ROWS = 16
# Standard deviation needs two moments per block rather than one sum, so blocks only pay off for longer windows.
_SHORT_STDDEV_WINDOW_ROWS = 32
_MIN_BLOCK_ROWS = 10


def _frame_aggregate_sql(
    aggregate: str, value: str, n_rows: int, series: SeriesSpec
) -> str:
    """Build SQL for a sliding aggregate. Nulls propagate as NaN, which costs half as much as counting the values."""
    require_positive(window=n_rows)
    return f"{aggregate}(coalesce({value}, double('NaN'))) {series.over(f'ROWS {n_rows - 1} PRECEDING')}"


def _block_aggregates_sql(
    aggregate: str,
    value: str,
    n_rows: int,
    series: SeriesSpec,
    block_col: str | None = None,
) -> list[tuple[int, str]]:
    """Split a frame into blocks and return (size, aggregate SQL) pairs. Costs about `2 * sqrt(n_rows)` steps per row."""
    block_rows = _MIN_BLOCK_ROWS * (
        1 if block_col else max(1, math.isqrt(n_rows) // _MIN_BLOCK_ROWS)
    )
    block_sql = (
        quoted(block_col)
        if block_col
        else _frame_aggregate_sql(aggregate, value, block_rows, series)
    )
    remainder = n_rows % block_rows
    blocks = [
        (block_rows, f"lag({block_sql}, {offset}) {series.over()}")
        for offset in range(remainder, n_rows, block_rows)
    ]
    return (
        [
            *blocks,
            (remainder, _frame_aggregate_sql(aggregate, value, remainder, series)),
        ]
        if remainder
        else blocks
    )


def _rolling_sum_sql(
    value: str, n_rows: int, series: SeriesSpec, block_sums_col: str | None = None
) -> str:
    """Build SQL for a rolling sum.

    Unlike a difference of cumulative sums, this never subtracts, so an outlier causes no rounding error once it has
    left the window.
    """
    if n_rows <= _SHORT_WINDOW_ROWS:
        return _frame_aggregate_sql("sum", value, n_rows, series)
    return f"({' + '.join(block_sum for _, block_sum in _block_aggregates_sql('sum', value, n_rows, series, block_sums_col))})"


def _rolling_stddev_sql(value: str, n_rows: int, series: SeriesSpec) -> str:
    """Build SQL for a rolling sample standard deviation.

    Long frames add the within-block and between-block sums of squares. The block means are first shifted by one of
    those means, to avoid losing precision on values far from zero.
    """
    if n_rows <= _SHORT_STDDEV_WINDOW_ROWS:
        return _frame_aggregate_sql("stddev_samp", value, n_rows, series)
    within_squares = " + ".join(
        f"{size} * {variance}"
        for size, variance in _block_aggregates_sql("var_pop", value, n_rows, series)
    )
    (_, shift), *other_blocks = _block_aggregates_sql("avg", value, n_rows, series)
    shifted_squares = " + ".join(
        f"{size} * ({mean} - {shift}) * ({mean} - {shift})"
        for size, mean in other_blocks
    )
    shifted_sum = " + ".join(
        f"{size} * ({mean} - {shift})" for size, mean in other_blocks
    )
    return f"sqrt(({within_squares} + greatest({shifted_squares} - pow({shifted_sum}, 2) / {n_rows}, 0)) / {n_rows - 1})"


def _null_if_incomplete(result_sql: str, n_rows: int, series: SeriesSpec) -> Column:
    """Return the result, or null if it is NaN or its window extends before the first row."""
    return expr(
        f"CASE WHEN lag(true, {n_rows - 1}) {series.over()} THEN nanvl({result_sql}, NULL) END"
    )


def block_sums(value: str, series: SeriesSpec) -> Column:
    """Return short-block sums that `rolling_mean` can combine into long windows."""
    return expr(_frame_aggregate_sql("sum", quoted(value), _MIN_BLOCK_ROWS, series))


def rolling_mean(
    value: str, n_rows: int, series: SeriesSpec, block_sums_col: str | None = None
) -> Column:
    """Return the mean of the last `n_rows` values. A precomputed `block_sums` column saves one pass over the rows."""
    return _null_if_incomplete(
        f"{_rolling_sum_sql(quoted(value), n_rows, series, block_sums_col)} / {n_rows}",
        n_rows,
        series,
    )


def rolling_stddev(returns: str, n_rows: int, series: SeriesSpec) -> Column:
    """Return the sample standard deviation of the last `n_rows` returns, centred to avoid catastrophic cancellation."""
    return _null_if_incomplete(
        _rolling_stddev_sql(quoted(returns), n_rows, series), n_rows, series
    )


def difference(price: str, series: SeriesSpec) -> Column:
    """Return the price minus the previous price."""
    return expr(f"{quoted(price)} - lag({quoted(price)}) {series.over()}")


def relative_change(price: str, n_rows: int, series: SeriesSpec) -> Column:
    """Return the fractional price change over `n_rows` rows, or null if the earlier price is missing or 0."""
    return expr(
        f"nanvl(try_divide({quoted(price)}, lag({quoted(price)}, {n_rows:d}) {series.over()}) - 1, NULL)"
    )


def relative_distance(price: str, average: str) -> Column:
    """Return `(price - average) / average`, or null if the average is missing or 0."""
    return expr(f"try_divide({quoted(price)} - {quoted(average)}, {quoted(average)})")


def relative_strength_index(changes: str, n_rows: int, series: SeriesSpec) -> Column:
    """Return the RSI: gains as a percentage of all movement in the last `n_rows` changes. Null, not 100, if no losses."""
    change = quoted(changes)
    gains = _rolling_sum_sql(f"if({change} < 0, 0, {change})", n_rows, series)
    losses = _rolling_sum_sql(f"if({change} > 0, 0, -{change})", n_rows, series)
    return _null_if_incomplete(
        f"100 - 100 / (1 + try_divide({gains}, {losses}))", n_rows, series
    )

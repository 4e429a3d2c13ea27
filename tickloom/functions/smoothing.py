"""Exponential moving averages (EMAs) computed from running sums, so that they share a sort with the other indicators.

The recurrence is `e = q * e + (1 - q) * x`, with `q = 1 - 2 / (span + 1)`. After `n` values the EMA is `q ** n` times
the sum of the initial value and the running sum of `(1 - q) * x / q ** i`. Those terms would quickly overflow, so the
series is processed in blocks, each with its own scale factor. The block length is chosen so that `q` to that power is
the smallest positive double. Only the previous block's total therefore needs to be carried over: all older weights
underflow.

Even and odd blocks use separate running sums. While one accumulates, the other holds the carry. In the last two rows
before it is reused, a sum is reset to exactly zero by adding and then subtracting a number large enough to absorb it
in floating point. Partitioning the window by block would have the same effect, but would require another sort.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tickloom.functions.series import SeriesSpec
from tickloom.validation import require_positive

_SMALLEST_DOUBLE = math.ulp(0.0)
_ABSORBING = sys.float_info.max / 2
_EXPANDING_FRAME = "ROWS UNBOUNDED PRECEDING"


def decay(span: int) -> float:
    """Return the per-row decay factor for the given span."""
    require_positive(span=span)
    return 1 - 2 / (span + 1)


def effective_window_rows(span: int, tolerance: float) -> int:
    """Return the number of rows beyond which all older values have a combined weight of at most `tolerance`."""
    return math.ceil(math.log(tolerance, decay(span))) if span != 1 else 0


def count_preceding_values(value: str, series: SeriesSpec) -> Column:
    """Count the preceding rows where the SQL expression `value` is non-null. Only valid on rows where it is non-null."""
    return expr(f"count({value}) {series.over(_EXPANDING_FRAME)} - 1")


@dataclass(frozen=True)
class ExponentialMovingAverage:
    """EMA of `value`, seeded with `start` or, if that is null, with the first value. Both are SQL expressions.

    The column named by `before` must hold the result of `count_preceding_values`. Add the columns from `scale`, `sums`
    and `mean` in that order; the first two return column names that start with `prefix`. Rows with a null value are
    skipped and yield null. Values must be below 1e130.
    """

    value: str
    span: int
    before: str
    prefix: str
    start: str = "NULL"

    def scale(self) -> dict[str, Column]:
        """Return the scale factor column. It is 1 mid-block, leaving equal headroom against overflow and underflow."""
        return {
            self._scale: expr(
                f"pow({decay(self.span)}D, {self.before} % {2 * self._half} - {self._half})"
            )
        }

    def sums(self, series: SeriesSpec) -> dict[str, Column]:
        """Return columns for the two running sums, the first value, and the running minimum and maximum."""
        value = self.value
        sign = f"if({self.before} % 2 = 0, 1, -1)"
        term = f"try_divide({1 - decay(self.span)}D * {value}, {self._scale})"
        reset_term = f"if({self._is_clearing} AND {value} IS NOT NULL, {sign} * {_ABSORBING}D, NULL)"
        aggregates = {
            "even": f"sum(if({self._is_even}, {term}, {reset_term}))",
            "odd": f"sum(if({self._is_even}, {reset_term}, {term}))",
            "first": f"first({value}, true)",
            "lowest": f"min({value})",
            "highest": f"max({value})",
        }
        return {
            self.prefix + name: expr(f"{aggregate} {series.over(_EXPANDING_FRAME)}")
            for name, aggregate in aggregates.items()
        }

    def mean(self) -> Column:
        """Return the EMA, computed from the `scale` and `sums` columns."""
        if not (decay_factor := decay(self.span)):
            return expr(self.value)
        even, odd, first, lowest, highest = (
            self.prefix + n for n in ("even", "odd", "first", "lowest", "highest")
        )
        seed = f"coalesce({self.start}, {first})"
        half_block_decay = f"{decay_factor**self._half}D"
        previous_total = f"if({self._is_even}, {odd}, {even}) * {half_block_decay}"
        carry = f"if({self.before} < {2 * self._half}, {decay_factor}D * {seed}, {previous_total}) * ({self._scale} * {half_block_decay})"
        mean = f"if({self._is_even}, {even}, {odd}) * {self._scale} + if({self._is_clearing}, 0, {carry})"
        # Clamp to the range of the inputs so that a constant series stays exact despite rounding.
        clamped = f"least(greatest({mean}, least({seed}, {lowest})), greatest({seed}, {highest}))"
        return expr(f"if({self.value} IS NULL, NULL, {clamped})")

    @property
    def _half(self) -> int:
        return math.ceil(effective_window_rows(self.span, _SMALLEST_DOUBLE) / 2) or 1

    @property
    def _scale(self) -> str:
        return f"{self.prefix}scale"

    @property
    def _is_even(self) -> str:
        return f"{self.before} % {4 * self._half} < {2 * self._half}"

    @property
    def _is_clearing(self) -> str:
        return f"{self.before} % {2 * self._half} >= {2 * self._half - 2}"

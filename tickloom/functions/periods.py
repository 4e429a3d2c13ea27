"""Bar sizes and lookback periods.

All timestamps are `timestamp_ntz`, interpreted as UTC. They are never cast to a timezone-aware type, so results
do not depend on the session time zone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    date_sub,
    datediff,
    hour,
    lit,
    minute,
    month,
    nullif,
    pmod,
    regexp_extract,
    trunc,
    when,
    year,
)

TimeLike = str | date | datetime

MAX_LOOKBACK = "max"
_LOOKBACK_PATTERN = "([0-9]{1,3})(d|mo|y)"
_BAR_SIZE_PATTERN = "([1-9][0-9]{0,3})(m|h|d|wk|mo)"
_MINUTES_PER_UNIT = {"m": 1, "h": 60}
_DAYS_PER_UNIT = {"d": 1, "wk": 7}
_ANCHOR_MONDAY = "1970-01-05"


def as_datetime(value: TimeLike) -> datetime:
    """Convert an ISO 8601 string, date or datetime to a naive UTC datetime."""
    parsed = (
        value if isinstance(value, datetime) else datetime.fromisoformat(str(value))
    )
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def time_literal(value: TimeLike) -> Column:
    """Return `value` as a `timestamp_ntz` literal."""
    return lit(as_datetime(value).isoformat()).cast("timestamp_ntz")


def start_of_day(ts: Column) -> Column:
    """Truncate `ts` to the start of its day."""
    return ts.cast("date").cast("timestamp_ntz")


def month_start(ts_col: str) -> Column:
    """Truncate column `ts_col` to the first day of its month, as a date."""
    return trunc(col(ts_col).cast("date"), "month")


@dataclass(frozen=True)
class BarSize:
    """A bar duration in minutes (`m`), hours (`h`), days (`d`), weeks (`wk`) or months (`mo`)."""

    count: int
    unit: str

    @classmethod
    def parse(cls, text: str) -> BarSize:
        """Parse a bar size such as `30m`, `1h`, `1d`, `1wk` or `3mo`."""
        match = re.fullmatch(_BAR_SIZE_PATTERN, text)
        if not match:
            raise ValueError(
                f"a bar size looks like 30m, 1h, 1d, 1wk or 1mo, not {text!r}"
            )
        return cls(int(match[1]), match[2])

    @property
    def minutes(self) -> int | None:
        """The duration in minutes for intraday sizes, or None for daily and longer sizes."""
        return (
            self.count * _MINUTES_PER_UNIT[self.unit]
            if self.unit in _MINUTES_PER_UNIT
            else None
        )

    def start_of(self, ts: Column) -> Column:
        """Truncate `ts` to the start of its bar, aligned to midnight, a Monday or a January depending on the unit."""
        day = ts.cast("date")
        if self.minutes:
            minute_of_day = hour(ts) * 60 + minute(ts)
            return start_of_day(ts) + (
                minute_of_day - minute_of_day % self.minutes
            ).cast("interval minute")
        if self.unit in _DAYS_PER_UNIT:
            day_offset = pmod(
                datediff(day, lit(_ANCHOR_MONDAY)),
                self.count * _DAYS_PER_UNIT[self.unit],
            )
            return date_sub(day, day_offset).cast("timestamp_ntz")
        month_offset = pmod(year(day) * 12 + month(day) - 1, self.count)
        return add_months(trunc(day, "month"), -month_offset).cast("timestamp_ntz")


def validate_lookback(lookback: str) -> None:
    """Raise `ValueError` unless `lookback` is `max` or up to three digits followed by `d`, `mo` or `y`."""
    if lookback != MAX_LOOKBACK and not re.fullmatch(_LOOKBACK_PATTERN, lookback):
        raise ValueError(f"a lookback looks like 60d, 6mo, 5y or max, not {lookback!r}")


def is_valid_lookback(lookback: Column) -> Column:
    """Return a predicate that applies the `validate_lookback` check to a string column."""
    return lookback.rlike(rf"\A(?:{MAX_LOOKBACK}|{_LOOKBACK_PATTERN})\z")


def lookback_start(as_of: Column, lookback: Column) -> Column:
    """Subtract `lookback` from `as_of` in calendar units, clamping to month end. Null for `max` or malformed values."""
    count = nullif(
        regexp_extract(lookback, rf"\A{_LOOKBACK_PATTERN}\z", 1), lit("")
    ).cast("int")
    return (
        when(lookback.endswith("d"), as_of - count.cast("interval day"))
        .when(lookback.endswith("mo"), as_of - count.cast("interval month"))
        .when(lookback.endswith("y"), as_of - count.cast("interval year"))
    )

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from tests.helpers import NAN, columns, day, make_bar_deliveries, feed
from tickloom.functions.periods import (
    BarSize,
    lookback_start,
    validate_lookback,
    time_literal,
)
from tickloom.operators.deliveries import get_latest_bars, find_revisions
from tickloom.operators.quality import find_missing_sessions


def test_latest_bars_ignore_later_incomplete_deliveries(spark):
    bar = get_latest_bars(
        make_bar_deliveries(spark, [(0, 10.0), (0, 11.0), (0, None), (0, NAN)])
    ).first()
    assert (bar.close_price, bar.ingest_seq, bar.n_deliveries) == (11, 1, 2)


def test_revisions_include_reverts_but_not_consecutive_duplicates(spark):
    actual = columns(
        find_revisions(
            make_bar_deliveries(
                spark, [(0, 1.0), (0, 1.0), (0, 2.0), (0, 1.0), (0, 1.0)]
            )
        ),
        "ingest_seq",
    )
    assert (actual["ingest_seq"], actual["previous_seq"], actual["is_last"]) == (
        [2, 3],
        [1, 2],
        [False, True],
    )


def test_bar_start_handles_midnight_dst_gap_in_session_time_zone(spark):
    expected_starts = {
        "30m": datetime(2018, 11, 4, 0, 30),
        "1h": datetime(2018, 11, 4),
        "1d": datetime(2018, 11, 4),
        "1wk": datetime(2018, 10, 29),
        "1mo": datetime(2018, 11, 1),
        "3mo": datetime(2018, 10, 1),
    }
    ts = time_literal("2018-11-04T00:59:59.999999")
    actual = (
        spark.range(1)
        .select(*(BarSize.parse(size).start_of(ts) for size in expected_starts))
        .first()
    )
    assert list(actual) == list(expected_starts.values())


def test_lookback_uses_calendar_units_and_clamps_to_month_end(spark):
    cases = [
        ("2024-03-31", "1mo"),
        ("2024-02-29", "1y"),
        ("2024-03-01", "2d"),
        ("2024-03-01", "max"),
    ]
    actual = (
        spark.range(1)
        .select(
            *(
                lookback_start(time_literal(as_of), lit(lookback))
                for as_of, lookback in cases
            )
        )
        .first()
    )
    assert list(actual) == [
        datetime(2024, 2, 29),
        datetime(2023, 2, 28),
        datetime(2024, 2, 28),
        None,
    ]


@pytest.mark.parametrize("text", ["", "5Y", "1y\n", "two years", "10000d", "-1d"])
def test_rejects_malformed_periods(text):
    with pytest.raises(ValueError):
        validate_lookback(text)
    with pytest.raises(ValueError):
        BarSize.parse(text)


def test_gap_detection_ignores_weekends_and_holidays(spark):
    wednesday = 2
    saturday = 5
    holiday = 7
    next_wednesday = 9
    deliveries = make_bar_deliveries(
        spark, [(wednesday, 1.0), (saturday, 1.0), (next_wednesday, 1.0)]
    )
    instruments = feed(
        spark, "instruments", [("A", None, "X", False, None, None, None)]
    )
    holidays = feed(spark, "market_holidays", [("X", day(holiday).date(), None)] * 2)
    assert find_missing_sessions(deliveries, instruments, holidays).collect() == [
        ("A", day(3).date(), day(8).date(), 3)
    ]

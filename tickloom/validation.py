"""Argument validation that runs while a plan is built, before any data is read."""

from __future__ import annotations

from collections.abc import Iterable
from numbers import Integral

from pyspark.sql import DataFrame


def find_missing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names missing from `df`. Matching is case-insensitive, like Spark's column resolution."""
    existing_columns = {column.lower() for column in df.columns}
    return [name for name in names if name.lower() not in existing_columns]


def require_columns(df: DataFrame, names: Iterable[str], role: str) -> None:
    """Raise `ValueError` unless `df` has all the named columns; `role` describes their purpose in the message."""
    if missing_columns := find_missing_columns(df, names):
        raise ValueError(
            f"missing {role} column {', '.join(missing_columns)}; the table has {', '.join(df.columns)}"
        )


def require_positive(**counts: int) -> None:
    """Raise `ValueError` unless every keyword argument is a positive integer."""
    for name, count in counts.items():
        if not isinstance(count, Integral) or count < 1:
            raise ValueError(
                f"{name} must be a whole number of at least 1, not {count!r}"
            )


def require_train_ratio(ratio: float) -> None:
    """Raise `ValueError` unless `ratio` is strictly between 0 and 1, allowing both a train and a test split."""
    if not 0 < ratio < 1:
        raise ValueError(
            f"the train ratio must lie strictly between 0 and 1, not {ratio!r}"
        )

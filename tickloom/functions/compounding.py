"""Compounding of returns. Uses products rather than sums of logarithms because a short can lose more than 100%."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, max_by, product, when

from tickloom.functions.series import SeriesSpec


def equity_curve(returns: Column, series: SeriesSpec) -> Column:
    """Return the cumulative product of `1 + returns`. A null return yields null, and compounding resumes after it."""
    return when(returns.isNotNull(), product(1 + returns).over(series.so_far()))


def compound_growth(returns: Column) -> Column:
    """Aggregate: the product of `1 + returns` over non-null returns, or 1 if there are none."""
    return coalesce(product(1 + returns), lit(1.0))


def final_equity(returns: Column) -> Column:
    """Aggregate: the last value of `equity_curve`, computed without sorting. Null if the latest return is null."""
    return when(max_by(returns, "ts").isNotNull(), product(1 + returns))

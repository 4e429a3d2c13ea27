"""Helpers for building array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` references it for every array element."""
    return transform(F.array(value), lambda bound_value: func(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of `values` under an associative `combine` (Hillis-Steele, O(n log n))."""

    def scan_step(acc: Column, offset: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= offset, combine(get(acc, i - offset), x)).otherwise(
                x
            ),
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(
            transform(exponents, lambda n: F.pow(2, n).cast("int")), array, scan_step
        )

    return bind_once(values, scan)

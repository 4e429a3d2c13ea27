"""Helpers for unpivoting one wide row into multiple narrow rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct


def alias_columns(values: Mapping[str, object]) -> list[Column]:
    """Return each expression or constant as a column aliased to its key."""
    return [lit(value).alias(name) for name, value in values.items()]


def struct_array(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build an array with one struct per mapping. All mappings must have the same keys in the same order."""
    return array(*(struct(*alias_columns(row)) for row in rows))


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a `select` expression that emits one row per mapping, with its keys as columns."""
    return inline(struct_array(rows))

"""Missing value handling. Feeds use null or NaN; the library always represents missing values as null."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, nanvl


def nan_to_null(column: str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(column, lit(None))


def is_complete(df: DataFrame, columns: Iterable[str] | None = None) -> Column:
    """Return a predicate that is true where none of `columns` (default: all) is null or NaN.

    Unlike `dropna`, it can be pushed down to the Parquet scan.
    """
    float_columns = {
        name.lower() for name, dtype in df.dtypes if dtype in ("double", "float")
    }
    predicates = ["true"]
    for name in df.columns if columns is None else columns:
        quoted_name = f"`{name.replace('`', '``')}`"
        predicates.append(f"isnotnull({quoted_name})")
        if name.lower() in float_columns:
            predicates.append(f"NOT isnan({quoted_name})")
    return expr(" AND ".join(predicates))

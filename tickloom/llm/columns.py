"""Column expressions and a lookup join shared by the corpus operators. Everything runs in the JVM."""

from __future__ import annotations

import json
import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def split_on_whitespace(text: Column) -> Column:
    """Split the text on ASCII whitespace into non-empty tokens."""
    return regexp_extract_all(text, lit(_NON_WHITESPACE_PATTERN), 0)


def nested_literal(value: object, schema: str) -> Column:
    """Encode nested lists and dicts as a single literal, which Catalyst parses once at planning time."""
    return from_json(lit(json.dumps(value)), schema)


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def look_up(df: DataFrame, lookup_df: DataFrame, **keys: Column) -> DataFrame:
    """Left join `lookup_df` onto `df` and add its non-key columns, which are null for unmatched rows.

    `keys` maps each join key in `lookup_df` to an expression over `df`. The join is null-safe. Spark broadcasts
    `lookup_df` only if it measures it as small. Otherwise both sides get a new shuffle, which is the plan shape that
    adaptive query execution needs to split skewed keys.
    """
    prefix = "_found_"
    while any(name.lower().startswith(prefix) for name in df.columns):
        prefix += "_"
    join_keys = {f"{prefix}key_{name}": key for name, key in keys.items()}
    prefixed_df = lookup_df.toDF(*(prefix + name for name in lookup_df.columns))
    join_conditions = [
        col(f"{prefix}key_{name}").eqNullSafe(col(prefix + name)) for name in keys
    ]
    joined_df = df.withColumns(join_keys).join(prefixed_df, join_conditions, "left")
    value_columns = {
        name: col(prefix + name) for name in lookup_df.columns if name not in keys
    }
    return joined_df.withColumns(value_columns).drop(*join_keys, *prefixed_df.columns)

"""Helpers for building grain keys, sort keys, SQL literals and columns from SQL strings."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, least, lit


def exprs(*unnamed_exprs: str, **named_exprs: str) -> list[Column]:
    """Convert SQL expressions to columns, aliasing keyword arguments to their keyword."""
    aliased_exprs = (f"{sql} AS {name}" for name, sql in named_exprs.items())
    return [expr(sql) for sql in (*unnamed_exprs, *aliased_exprs)]


def to_sql_literals(values: Iterable[str]) -> str:
    """Format the values as a comma-separated list of SQL string literals."""
    # Escape the brace so that Spark doesn't apply variable substitution to '${name}'.
    escaped = (re.sub(r"[\\'{]", r"\\\g<0>", value) for value in values)
    return ", ".join(f"'{value}'" for value in escaped)


def grain_key(*parts: str) -> Column:
    """Concatenate the parts with '|'. A null part nulls the key, so not-null checks catch it."""
    return expr(grain_key_sql(*parts))


def grain_key_sql(*parts: str) -> str:
    """Build the SQL for `grain_key`."""
    return " || '|' || ".join(f"string({part})" for part in parts)


def nulls_last_key(*columns: str) -> Column:
    """Build a struct sort key that compares like `ORDER BY columns`, each with nulls last.

    Its `min` selects a group's first row with a map-side combine, which a window cannot do.
    """
    fields = ", ".join(f"{name} IS NULL AS {name}_is_null, {name}" for name in columns)
    return expr(f"struct({fields})")


def clip(value: Column | str, lower: Column | float, upper: Column | float) -> Column:
    """Clamp the value to the range [lower, upper]."""
    return least(greatest(value, lit(lower)), lit(upper))

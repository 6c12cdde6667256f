"""Lookups in Meta's action arrays, which hold one (action_type, value) entry per action type."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from spendtrace.functions.amounts import parse_number


def action_value(actions: str, action_type: str) -> Column:
    """Return the value of the first entry of exactly this type, or null if not a finite number.

    Defaults to 0 if the array is null, no entry matches, or the entry's value is null.
    """
    index_sql = f"int(array_position({actions}.action_type, {action_type})) - 1"
    return parse_number(f"coalesce(get({actions}, {index_sql}).value, '0')")


def action_types(*action_arrays: str) -> Column:
    """Return the distinct non-null action types across all the arrays."""
    types_sql = ", ".join(
        f"coalesce({actions}.action_type, array())" for actions in action_arrays
    )
    return expr(f"array_except(concat({types_sql}), array(string(NULL)))")

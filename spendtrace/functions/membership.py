"""Null-safe semi and anti joins. The join strategy is left to Spark."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def null_safe_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match `keys` on all of its columns, using null-safe equality."""
    # Spark can split a skewed key on the `df` side of the join, but not on the `keys` side.
    return _join(df, keys.distinct(), "left_semi")


def null_safe_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that `null_safe_semi_join` excludes. `keys` must not contain hot keys."""
    return _join(df, keys, "left_anti")


def _join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    renamed_keys = keys.toDF(*(f"_wanted_{name}" for name in keys.columns))
    join_condition = " AND ".join(f"{name} <=> _wanted_{name}" for name in keys.columns)
    return df.join(renamed_keys, expr(join_condition), how)

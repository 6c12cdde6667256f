"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    length,
    lit,
    make_valid_utf8,
    row_number,
    sequence,
    size,
    transform,
    when,
)


def sanitize_text(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark lambdas lack subexpression elimination."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative function.

    The offset doubles on each pass, which takes O(n log n) time. Appending to an array one element
    at a time would take O(n^2).
    """

    def combine_at_offset(acc: Column, offset: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i < offset, x).otherwise(combine(acc[i - offset], x)),
        )

    def scan(items: Column) -> Column:
        passes = sequence(lit(0), length(F.bin(size(items))) - 1)
        return aggregate(
            transform(passes, lambda n: F.pow(2, n).cast("int")),
            items,
            combine_at_offset,
        )

    return let(values, scan)


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo `folds` equals `fold`. False for null ids."""
    return (crc32(col(id_col).cast("string").cast("binary")) % folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any in `df`, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def first_per_key(df: DataFrame, key: str, *order_by: Column) -> DataFrame:
    """Return the first row per key. Each task shuffles only one row per key, which avoids skew."""
    row_num_col = unique_column_name(df, "place")
    ranked_df = df.withColumn(
        row_num_col, row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked_df.filter(col(row_num_col) == 1).drop(row_num_col)

"""Utilities for handling data skew, where a single key may account for a third of all rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, isnull, when

from spendtrace.functions.columns import exprs
from spendtrace.session import shuffle_partitions

# A key with fewer rows than this is never hot: processing it in one task is faster than splitting.
MIN_HOT_ROWS_SETTING = "spark.spendtrace.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 50_000

_SAMPLES_PER_HOT_KEY = 100
_SALT = "_salt"
_SALTS_PER_TASK = 4


class HotKeys(NamedTuple):
    """Keys with more rows than the per-task average. Their number never exceeds the task count."""

    # Predicate that is true for rows with a hot key. Never evaluates to null.
    match: Column
    estimated_rows: float


def min_hot_rows(df: DataFrame) -> int:
    """Return the row count threshold below which a group is processed by a single task."""
    return int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
    )


def find_hot_keys(df: DataFrame, key: str) -> HotKeys | None:
    """Detect the hot keys in a column, including null. Return None if there are none.

    Row counts are estimated from a small sample of the column. They only affect how rows are
    distributed across tasks, so a misclassified key affects performance but not correctness.
    """
    num_tasks = shuffle_partitions(df.sparkSession)
    min_rows = min_hot_rows(df)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    counts = (
        df.select(key)
        .sample(fraction, seed=0)
        .rollup(key)
        .agg(*exprs(probes="count(*)", is_total=f"grouping({key})"))
        .filter(f"probes >= {min_rows * fraction}")
        .orderBy(desc("is_total"), desc("probes"))
        .take(num_tasks + 1)
    )
    hot_counts = {
        row[key]: row.probes
        for row in counts[1:]
        if row.probes * num_tasks > counts[0].probes
    }
    if not hot_counts:
        return None
    is_hot_value = col(key).isin([value for value in hot_counts if value is not None])
    predicate = when(isnull(key), None in hot_counts).otherwise(is_hot_value)
    return HotKeys(predicate, sum(hot_counts.values()) / fraction)


def join_with_skew_handling(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join a potentially skewed DataFrame to a lookup table with one row per key.

    Hot keys use a broadcast join to avoid a shuffle, broadcasting at most one row per task. Both
    inputs are then read more than once, so they should be scans.
    """
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df.join(lookup, key)
    hot_joined = df.filter(hot_keys.match).join(
        broadcast(lookup.filter(hot_keys.match)), key
    )
    return df.filter(~hot_keys.match).join(lookup, key).unionByName(hot_joined)


def with_group_aggregates(
    df: DataFrame,
    group_keys: Sequence[str],
    salt_by: str,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add group-level aggregates, each specified as a (function, value) pair, to every row.

    A skew-safe `function(value) OVER (PARTITION BY group_keys)`. Rows are salted by the `salt_by`
    column, only the partial aggregates are merged in one task, and the result is joined back on
    the group keys and salt. Each function must be able to merge its own partial results, like sum,
    min and max. The group keys must not be null. `df` is read twice, so it should be a scan.
    """
    num_salts = _SALTS_PER_TASK * shuffle_partitions(df.sparkSession)
    salted = df.selectExpr("*", f"pmod(xxhash64({salt_by}), {num_salts}) AS {_SALT}")
    partial_aggregates = salted.groupBy(*group_keys, _SALT).agg(
        *exprs(
            **{
                name: f"{function}({value})"
                for name, (function, value) in aggregates.items()
            }
        )
    )
    window = f"OVER (PARTITION BY {', '.join(group_keys)})"
    group_aggregates = partial_aggregates.selectExpr(
        *group_keys,
        _SALT,
        *(
            f"{function}({name}) {window} AS {name}"
            for name, (function, _) in aggregates.items()
        ),
    )
    return salted.join(group_aggregates, [*group_keys, _SALT]).drop(_SALT)


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row `count_column` times, distributing large counts across tasks."""
    chunk_size = min_hot_rows(df)
    return (
        df.filter(f"{count_column} > 0")
        .selectExpr(
            "*", f"explode(sequence({count_column}, 1L, -{chunk_size}L)) AS _left"
        )
        .repartition(shuffle_partitions(df.sparkSession))
        .selectExpr(
            "*",
            f"explode(array_repeat(true, int(least(_left, {chunk_size})))) AS _copy",
        )
        .drop(count_column, "_left", "_copy")
    )

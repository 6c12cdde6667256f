"""Ordered window functions for skewed keys that are too large for one task.

A Spark window sorts each key in a single task, and adaptive execution cannot split it. The shared
`guest` checkout or a crawler can account for a third of a table, so `Sequences` uses three steps:

1. Range-partition hot keys (those with more rows than the per-task average) into ordered *slices*.
2. Evaluate the window function within each slice. Every other key is a single slice.
3. Aggregate each slice to one summary row, and adjust its results using the preceding summaries.

Results are exact for any slice boundaries. The boundaries are fixed before the query runs, so a
retried task sees the same slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    collect_list,
    count,
    expr,
    first,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
)

from spendtrace.functions.columns import nulls_last_key
from spendtrace.functions.frames import union_all
from spendtrace.operators.skew import HotKeys, find_hot_keys, min_hot_rows
from spendtrace.session import shuffle_partitions
from spendtrace.storage.scratch import materialize

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 10


@dataclass(frozen=True)
class SequenceFunction:
    """A window function and the expressions that carry its state across slices."""

    # The window function evaluated over one ordered slice.
    within: Callable[[WindowSpec], Column]
    # Aggregates a slice into its summary, given the rows' sort key.
    summary: Callable[[Column], Column]
    # Aggregates the summaries of all preceding slices into the carried state.
    carry: Callable[[str], Column]
    # SQL template merging the {carried} state (null in a first slice) with the slice's {own} value.
    resume: str


def position() -> SequenceFunction:
    """Compute the 1-based row number within each sequence."""
    return SequenceFunction(
        within=row_number().over,
        summary=lambda _: count("*"),
        carry=F.sum,
        resume="coalesce({carried}, 0) + {own}",
    )


def running_total(expression: str) -> SequenceFunction:
    """Compute the cumulative sum of a non-null SQL expression, including the current row."""
    sum_expr = expr(f"sum({expression})")
    return SequenceFunction(
        within=lambda window: sum_expr.over(_cumulative_window(window)),
        summary=lambda _: sum_expr,
        carry=F.sum,
        resume="coalesce({carried}, 0) + {own}",
    )


def running_min(column: str) -> SequenceFunction:
    """Compute the minimum non-null value up to and including the current row."""
    return SequenceFunction(
        within=lambda window: F.min(column).over(_cumulative_window(window)),
        summary=lambda _: F.min(column),
        carry=F.min,
        resume="least({carried}, {own})",
    )


def first_value(column: str) -> SequenceFunction:
    """Get the column's value from the first row of the sequence, even if it is null."""
    return SequenceFunction(
        within=lambda window: first(column).over(_cumulative_window(window)),
        summary=lambda sort_key: min_by(struct(column), sort_key),
        carry=first,
        resume=f"if({{carried}} IS NULL, {{own}}, {{carried}}.{column})",
    )


def previous_row(*columns: str) -> SequenceFunction:
    """Get the given columns from the previous row as a struct, or null for the first row."""
    row = struct(*columns)
    return SequenceFunction(
        within=lag(row).over,
        summary=lambda sort_key: max_by(row, sort_key),
        carry=last,
        resume="coalesce({own}, {carried})",
    )


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by a key and ordered by columns, ascending with nulls last."""

    key: str
    order: Sequence[str]
    # If there are hot keys, includes `_slice` and `_hot_key` (a numeric ID, null for other keys).
    labelled: DataFrame
    hot: HotKeys | None = None

    @classmethod
    def of(cls, df: DataFrame, key: str, order_by: Sequence[str]) -> "Sequences":
        """Detect and slice the hot keys. `df` is read more than once, so it should be a scan.

        Rows that tie on `order_by` must be interchangeable for the functions applied later.
        """
        hot_keys = find_hot_keys(df, key)
        if hot_keys is None:
            return cls(key, order_by, df)
        boundaries = _Cuts.probe(df, key, order_by, hot_keys)
        if boundaries.has_long_tie:
            # A boundary cannot split tied rows, so add a tiebreaker ID to the hot rows. The IDs
            # depend on the partitioning, so materialize them before use.
            hot_df = df.filter(hot_keys.match).withColumn(
                "_tie", monotonically_increasing_id()
            )
            df = union_all(
                [materialize(hot_df, "numbered"), df.filter(~hot_keys.match)]
            )
            order_by = [*order_by, "_tie"]
            boundaries = _Cuts.probe(df, key, order_by, hot_keys)
        return cls(key, order_by, boundaries.label(df, key, order_by), hot_keys)

    def with_columns(self, **functions: SequenceFunction) -> "Sequences":
        """Add one column per function, shuffling the rows once.

        A subsequent call can use these columns. It reshuffles only the hot rows, to aggregate them.
        """
        partition_by = [self.key, "_slice"] if self.hot else [self.key]
        window = Window.partitionBy(*partition_by).orderBy(
            *map(asc_nulls_last, self.order)
        )
        df = self.labelled.withColumns(
            {name: f.within(window) for name, f in functions.items()}
        )
        if self.hot:
            adjusted_columns = {
                name: expr(function.resume.format(carried=f"_carried.{name}", own=name))
                for name, function in functions.items()
            }
            # Small enough to broadcast: one row per slice, a few times the shuffle partition count.
            # Materialize it once so that downstream uses don't rescan the table to recompute it.
            carried_state = broadcast(materialize(self._carries(functions), "carries"))
            df = df.join(carried_state, ["_hot_key", "_slice"], "left").withColumns(
                adjusted_columns
            )
        return replace(self, labelled=df.drop("_carried"))

    def rows(self) -> DataFrame:
        """Return all rows with the added columns, dropping the internal helper columns."""
        return self.labelled.drop("_hot_key", "_slice", "_tie")

    def _carries(self, functions: Mapping[str, SequenceFunction]) -> DataFrame:
        sort_key = nulls_last_key(*self.order)
        summaries = (
            self.labelled.filter(self.hot.match)
            .groupBy("_hot_key", "_slice")
            .agg(
                *(
                    function.summary(sort_key).alias(name)
                    for name, function in functions.items()
                )
            )
        )
        window = Window.partitionBy("_hot_key").orderBy("_slice")
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        carry_exprs = [
            f.carry(name).over(window).alias(name) for name, f in functions.items()
        ]
        return summaries.select(
            "_hot_key", "_slice", struct(*carry_exprs).alias("_carried")
        )


@dataclass(frozen=True)
class _Cuts:
    """Slice boundaries per hot key: the ascending lower bounds of all slices but the first."""

    by_key: DataFrame
    most_per_key: int
    # Whether a run of rows with the same sort key is too large for one task.
    has_long_tie: bool

    @classmethod
    def probe(
        cls, df: DataFrame, key: str, order_by: Sequence[str], hot_keys: HotKeys
    ) -> "_Cuts":
        """Estimate balanced slice boundaries from a sample sized by task count, not row count."""
        spark = df.sparkSession
        sample_size = _SAMPLES_PER_SLICE * _SLICES_PER_TASK * shuffle_partitions(spark)
        fraction = min(1.0, sample_size / hot_keys.estimated_rows)
        tie_limit = max(
            _SLICES_PER_TASK * _SAMPLES_PER_SLICE, round(min_hot_rows(df) * fraction)
        )
        boundaries = (
            df.sample(fraction, seed=0)
            .filter(hot_keys.match)
            .groupBy(key)
            .agg(sort_array(collect_list(nulls_last_key(*order_by))).alias("probes"))
            .selectExpr(
                f"{key} AS _cut_key",
                "monotonically_increasing_id() AS _hot_key",
                f"filter(probes, (probe, i) -> (i + 1) % {_SAMPLES_PER_SLICE} = 0) AS _cuts",
                f"size(filter(probes, (probe, i) -> probe = get(probes, i + {tie_limit}))) AS ties",
            )
            .toArrow()
        )
        return cls(
            by_key=spark.createDataFrame(boundaries.drop_columns("ties")),
            most_per_key=pc.max(pc.list_value_length(boundaries["_cuts"])).as_py() or 0,
            has_long_tie=any(boundaries["ties"].to_pylist()),
        )

    def label(self, df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
        """Add `_hot_key`, and assign each row's `_slice` by binary search over the boundaries."""
        joined = df.join(broadcast(self.by_key), expr(f"{key} <=> _cut_key"), "left")
        labelled = joined.withColumns(
            {
                "_place": when(isnotnull("_hot_key"), nulls_last_key(*order_by)),
                "_slice": lit(0),
            }
        )
        for power in reversed(range(self.most_per_key.bit_length())):
            step = f"if(get(_cuts, _slice + {2**power - 1}) <= _place, {2**power}, 0)"
            labelled = labelled.withColumn("_slice", expr(f"_slice + {step}"))
        return labelled.drop("_cut_key", "_cuts", "_place")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

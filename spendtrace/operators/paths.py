"""Conversion paths: the ordered channels of a journey, with consecutive duplicates collapsed.

Paths are never truncated, but a crawler's path could be too large for one task. They are therefore
materialized in bounded segments, which are concatenated only for journeys that could rank in the
top N.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from spendtrace.functions.amounts import null_safe_sums
from spendtrace.functions.columns import exprs
from spendtrace.functions.dates import MICROS_PER_HOUR
from spendtrace.operators.journeys import JOURNEY_KEY
from spendtrace.storage.scratch import materialize

PATH_SEPARATOR = ">"
STEPS_PER_PIECE = 10_000


def conversion_paths(touches: DataFrame, places: int = 100) -> DataFrame:
    """Return the top `places` paths by conversion count."""
    outcome_aggs = null_safe_sums(
        journeys="1",
        conversions="int(converted)",
        micros="CAST(if(converted, micros, 0) AS decimal(20,0))",
    )
    top_paths = (
        find_top_path_candidates(touches, places)
        .groupBy("path")
        .agg(*outcome_aggs)
        .filter("conversions > 0")
        .orderBy(desc("conversions"), "path")
        .limit(places)
    )
    return top_paths.selectExpr(
        "row_number() OVER (ORDER BY conversions DESC, path) AS place",
        "path",
        "journeys",
        "conversions",
        "conversions / journeys AS conversion_rate",
        f"double(micros) / conversions / {MICROS_PER_HOUR} AS mean_hours",
    )


def find_top_path_candidates(touches: DataFrame, places: int) -> DataFrame:
    """Return the full `path`, duration and outcome of journeys that could rank in the top `places`.

    A path's conversions cannot exceed the total for all journeys of the same length. Journeys
    longer than the maximum length that meets the conversion threshold can therefore be pruned.
    """
    segments = materialize(_build_path_segments(touches), "paths")
    lengths = segments.groupBy(*JOURNEY_KEY).agg(
        *null_safe_sums("steps", conversions="int(converted)")
    )
    max_length = (
        lengths.groupBy("steps")
        .agg(*null_safe_sums("conversions"))
        .filter(f"conversions >= {_get_conversion_threshold(segments, places)}")
        .selectExpr("coalesce(max(steps), 0)")
    )
    too_long = lengths.filter(col("steps") > max_length.scalar())
    journey_aggs = exprs(
        path=_concat_path_sql("piece", "path", "steps > 0"),
        micros="max(ended) - min(began)",
        converted="bool_or(converted)",
    )
    return (
        segments.join(too_long, list(JOURNEY_KEY), "left_anti")
        .groupBy(*JOURNEY_KEY)
        .agg(*journey_aggs)
    )


def _build_path_segments(touches: DataFrame) -> DataFrame:
    segment_aggs = exprs(
        path=_concat_path_sql("step_number", "channel", "is_new_step"),
        steps="count_if(is_new_step)",
        began="min(unix_micros(started_at))",
        ended="max(unix_micros(started_at))",
        starts_journey="bool_or(starts_journey)",
        converted="bool_or(order_id IS NOT NULL)",
    )
    segment_keys = exprs(*JOURNEY_KEY, piece=f"step_number div {STEPS_PER_PIECE}")
    return touches.groupBy(*segment_keys).agg(*segment_aggs)


def _get_conversion_threshold(segments: DataFrame, places: int) -> int:
    """Return a lower bound on the conversions of any top path, using single-segment journeys."""
    counts = (
        segments.filter("starts_journey AND converted")
        .groupBy("path")
        .count()
        .select("count")
    )
    top_counts = counts.orderBy(desc("count")).take(places)
    return top_counts[-1]["count"] if len(top_counts) == places else 1


def _concat_path_sql(order: str, text: str, condition: str) -> str:
    """Build a SQL aggregate concatenating `text` from matching rows, sorted by `order`."""
    sorted_steps = (
        f"sort_array(collect_list(struct({order}, {text})) FILTER (WHERE {condition}))"
    )
    return f"array_join({sorted_steps}.{text}, '{PATH_SEPARATOR}')"

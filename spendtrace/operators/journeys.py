"""Journeys: sequences of a visitor's sessions, ending at a checkout or an inactivity timeout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from spendtrace.functions.amounts import null_safe_sums
from spendtrace.functions.channels import channel_bit
from spendtrace.functions.columns import exprs
from spendtrace.functions.dates import MICROS_PER_HOUR
from spendtrace.operators.sequences import Sequences, previous_row, running_total

JOURNEY_KEY = ("visitor_id", "journey_number")
INACTIVITY_HOURS = 720

_TOUCH_COLUMNS = ("started_at", "session_id", "channel", "order_id")
# Duplicate sessions are adjacent after sorting, so deduplication needs no extra shuffle.
_IS_FIRST_OCCURRENCE = "session_id IS DISTINCT FROM before.session_id"


def journey_touches(
    sessions: DataFrame, inactivity_hours: int = INACTIVITY_HOURS
) -> DataFrame:
    """Deduplicate the staged sessions of known visitors and assign each a `journey_number`.

    `is_new_step` flags sessions that start a journey (`starts_journey`) or change channel.
    `step_number` is the running count of those sessions per visitor.
    """
    starts_journey = _starts_journey_sql(inactivity_hours)
    is_new_step = f"{starts_journey} OR before.channel != channel"
    numbered = _sequence_sessions(sessions).with_columns(
        journey_number=running_total(f"int({starts_journey})"),
        step_number=running_total(f"int({is_new_step})"),
    )
    deduplicated = numbered.rows().filter(_IS_FIRST_OCCURRENCE)
    return deduplicated.selectExpr(
        "visitor_id",
        "int(journey_number) AS journey_number",
        *_TOUCH_COLUMNS,
        f"{starts_journey} AS starts_journey",
        f"{is_new_step} AS is_new_step",
        "step_number",
    )


def channel_transitions(
    sessions: DataFrame, inactivity_hours: int = INACTIVITY_HOURS
) -> DataFrame:
    """Count transitions and conversions per channel pair. Journeys start from a null channel."""
    previous_channel = (
        f"if({_starts_journey_sql(inactivity_hours)}, NULL, before.channel)"
    )
    return (
        _sequence_sessions(sessions)
        .rows()
        .filter(_IS_FIRST_OCCURRENCE)
        .groupBy(*exprs(previous_channel=previous_channel), "channel")
        .agg(*exprs(moves="count(*)", conversions="count(order_id)"))
    )


def first_last_touch_aggregates() -> list[Column]:
    """Return aggregate expressions for a group's `first` and `last` touches, as structs."""
    return exprs(
        first="min(struct(started_at, session_id, channel))",
        last="max(struct(started_at, session_id, channel, order_id))",
    )


def visitor_journeys(touches: DataFrame) -> DataFrame:
    """Aggregate touches to one row per journey. Converted journeys have a non-null `order_id`."""
    journeys = touches.groupBy(*JOURNEY_KEY).agg(
        *first_last_touch_aggregates(), count("*").alias("sessions")
    )
    return journeys.selectExpr(
        *JOURNEY_KEY,
        "first.started_at",
        "last.started_at AS ended_at",
        "sessions",
        "first.channel AS first_channel",
        "last.channel AS last_channel",
        "last.order_id",
    )


def channel_set_outcomes(touches: DataFrame) -> DataFrame:
    """Count journeys and conversions per `channel_set`, a bitmask of the journey's channels."""
    return (
        touches.withColumn("channel_bit", channel_bit("channel"))
        .groupBy(*JOURNEY_KEY)
        .agg(*exprs(channel_set="bit_or(channel_bit)", conversions="count(order_id)"))
        .groupBy("channel_set")
        .agg(*null_safe_sums(journeys="1", conversions="conversions"))
    )


def _sequence_sessions(sessions: DataFrame) -> Sequences:
    identified_sessions = sessions.filter("visitor_id IS NOT NULL").select(
        "visitor_id", *_TOUCH_COLUMNS
    )
    sequences = Sequences.of(
        identified_sessions, "visitor_id", ["started_at", "session_id"]
    )
    return sequences.with_columns(before=previous_row(*_TOUCH_COLUMNS))


def _starts_journey_sql(inactivity_hours: int) -> str:
    gap_micros = "unix_micros(started_at) - unix_micros(before.started_at)"
    previous_ended = f"before.order_id IS NOT NULL OR {gap_micros} > {inactivity_hours * MICROS_PER_HOUR}"
    return f"({_IS_FIRST_OCCURRENCE} AND (before IS NULL OR {previous_ended}))"

"""Channel suggestions for unmapped traffic sources.

Two independent signals each score a source from 0 to 1 against a channel:

* spelling: the source, or a word in it, fuzzy-matches a source already mapped to the channel;
* campaign tags: its sessions carry tags that mapped sessions associate with the channel.

Both are computed on distinct sources, after orders and sessions have been aggregated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    length,
    levenshtein,
    lit,
    regexp_replace,
    split,
    struct,
    transform,
)

from spendtrace.functions.amounts import null_safe_sums
from spendtrace.functions.channels import CHANNEL_SOURCES, UNMAPPED_CHANNEL
from spendtrace.functions.columns import exprs
from spendtrace.functions.frames import union_all
from spendtrace.operators.versions import latest
from spendtrace.storage.scratch import materialize

# Matches below this similarity are treated as noise. It allows one edit in a five-letter word.
MIN_SIMILARITY = 0.8
# A tag is assigned to a channel that has at least this share of the tag's mapped sessions.
MIN_TAG_PURITY = 0.9
# Smoothing term added to the denominator of session shares, so that a rarely seen tag is only
# weak evidence.
PRIOR_SESSIONS = 2


def suggest_channels(
    orders: DataFrame, sessions: DataFrame, min_confidence: float = 0.5
) -> DataFrame:
    """Return each unmapped source with its volume and top channel, if it meets `min_confidence`."""
    is_unmapped = col("channel") == UNMAPPED_CHANNEL
    sessions_by_tag = sessions.groupBy("utm_source", "channel", "utm_campaign")
    session_counts = materialize(
        sessions_by_tag.agg(count("*").alias("sessions")), "visits"
    )
    unmapped_sources = materialize(
        union_all([orders.withColumn("orders", lit(1)), session_counts])
        .filter(is_unmapped)
        .groupBy("utm_source")
        .agg(*null_safe_sums("orders", "revenue", "sessions")),
        "sources",
    )
    tag_counts = session_counts.filter(isnotnull("utm_campaign"))
    signals = union_all(
        [
            _score_spelling_similarity(unmapped_sources),
            _score_tags(
                tag_counts.filter(is_unmapped), tag_counts.filter(~is_unmapped)
            ),
        ]
    )
    max_score_exprs = exprs(
        spelling_score="coalesce(max(spelling_score), 0)",
        resembles="max(struct(spelling_score, resembles)).resembles",
        tag_score="coalesce(max(tag_score), 0)",
    )
    scores = signals.groupBy("utm_source", "suggested_channel").agg(*max_score_exprs)
    # Noisy-OR: the probability that at least one of the two signals is correct.
    confidence = 1 - (1 - col("spelling_score")) * (1 - col("tag_score"))
    candidates = scores.withColumn("confidence", confidence).filter(
        confidence >= min_confidence
    )
    best_matches = latest(
        candidates, ["utm_source"], ["confidence", "tag_score", "suggested_channel"]
    )
    return unmapped_sources.join(best_matches, "utm_source", "left")


def _score_spelling_similarity(sources: DataFrame) -> DataFrame:
    """Score Levenshtein similarity to each known source, per token and with tokens concatenated."""
    non_letter_pattern = r"\P{L}+"
    variants = array_append(
        split("utm_source", non_letter_pattern),
        regexp_replace("utm_source", non_letter_pattern, ""),
    )
    known_sources = [
        struct(lit(channel).alias("suggested_channel"), lit(name).alias("resembles"))
        for channel, names in CHANNEL_SOURCES.items()
        for name in names
        if name
    ]

    def levenshtein_similarity(variant: Column) -> Column:
        max_length = greatest(length(variant), length("resembles"))
        return (max_length - levenshtein(variant, "resembles")) / max_length

    return (
        sources.select("utm_source", array_distinct(variants).alias("forms"))
        .select("*", inline(array(*known_sources)))
        .withColumn(
            "spelling_score", array_max(transform("forms", levenshtein_similarity))
        )
        .filter(col("spelling_score") >= MIN_SIMILARITY)
        .drop("forms")
    )


def _score_tags(unmapped: DataFrame, mapped: DataFrame) -> DataFrame:
    """Score each channel by its share of a source's sessions that have a recognised tag."""
    tag_channels = (
        mapped.groupBy("utm_campaign", col("channel").alias("suggested_channel"))
        .agg(*null_safe_sums("sessions"))
        .withColumn("purity", _share_of_sessions("utm_campaign"))
        .filter(col("purity") >= MIN_TAG_PURITY)
        .select("utm_campaign", "suggested_channel")
    )
    return (
        unmapped.join(tag_channels, "utm_campaign")
        .groupBy("utm_source", "suggested_channel")
        .agg(*null_safe_sums("sessions"))
        .withColumn("tag_score", _share_of_sessions("utm_source"))
        .drop("sessions")
    )


def _share_of_sessions(key: str) -> Column:
    """Return a row's smoothed share of sessions per key. A key has at most one row per channel."""
    return col("sessions") / (
        F.sum("sessions").over(Window.partitionBy(key)) + PRIOR_SESSIONS
    )

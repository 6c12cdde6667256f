"""Naive Bayes channel classifier for free-text short-link sources, trained on staff reviews.

Features are a source's words, their character trigrams (for typo tolerance), and the ad platform of
the campaigns its clicks are tagged with. Reviewed sources are scored leave-one-out, so agreement
with the reviews measures out-of-sample accuracy, and a high-confidence disagreement suggests a
mislabelled source.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from spendtrace.functions.amounts import null_safe_sums
from spendtrace.functions.channels import CHANNELS, clean_source
from spendtrace.functions.columns import exprs, to_sql_literals
from spendtrace.storage.scratch import materialize

# Fraction of a feature's overall rate added to each channel, so unseen features favour no channel.
SMOOTHING = 0.05
DISPUTE_CONFIDENCE = 0.99

# Weighted features. A word's trigrams are correlated, so their weights sum to 1.
_SOURCE_FEATURES_SQL = r"""
    flatten(transform(
        array_distinct(regexp_extract_all(utm_source, r'\p{L}+', 0)),
        word -> transform(
            sequence(0, length(word)),
            at -> struct(
                if(at = 0, 'word:' || word, substr('<' || word || '>', at, 3)) AS clue,
                if(at = 0, 1D, 1D / length(word)) AS weight))))
    || array(struct('platform:' || platform AS clue, 1D AS weight))
"""


def predict_link_source_channels(
    clicks: DataFrame, ads: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the click count, reviewed channel and predicted channel for each cleaned source.

    Takes raw clicks, staged ads, and reviews that label a `utm_source` with a `verdict`. The
    prediction and its confidence are null if none of the sources has been reviewed.
    """
    labels = reviews.select("utm_source", "verdict")
    sources = materialize(
        _aggregate_source_clicks(clicks, ads).join(labels, "utm_source", "left"),
        "sources",
    )
    features = sources.selectExpr(
        "utm_source", "clicks", "verdict", f"inline({_SOURCE_FEATURES_SQL})"
    )
    features = materialize(
        features.groupBy(features.columns[:-1]).agg(*null_safe_sums("weight")), "clues"
    )

    row_weights = {
        channel: f"if(verdict = '{channel}', weight, 0)" for channel in CHANNELS
    }
    feature_counts = (
        features.filter("verdict IS NOT NULL")
        .groupBy("clue")
        .agg(*null_safe_sums(**row_weights))
    )
    class_counts = dict(sources.groupBy("verdict").count().collect())
    loo_class_counts = {
        c: f"({class_counts.get(c, 0) + 1} - int(verdict <=> '{c}'))" for c in CHANNELS
    }
    loo_feature_counts = {
        c: f"greatest(coalesce({c}, 0) - {row_weights[c]}, 0)" for c in CHANNELS
    }
    overall_rate = f"({' + '.join(loo_feature_counts.values())} + 1) / ({' + '.join(loo_class_counts.values())})"

    def log_score_sql(channel: str) -> str:
        likelihood = f"{loo_feature_counts[channel]} / {loo_class_counts[channel]} + {SMOOTHING} * {overall_rate}"
        # Round so that floating-point summation order doesn't break ties.
        return f"round(ln({loo_class_counts[channel]}) + sum(weight * ln({likelihood})), 9)"

    has_labels = any(channel in class_counts for channel in CHANNELS)
    argmax_sql = "int(array_position(scores, array_max(scores)))"
    return (
        features.join(materialize(feature_counts, "seen"), "clue", "left")
        .groupBy("utm_source", "clicks", "verdict")
        .agg(*exprs(scores=f"array({', '.join(map(log_score_sql, CHANNELS))})"))
        .withColumn("scores", when(lit(has_labels), col("scores")))
        .selectExpr(
            "utm_source",
            "clicks",
            "verdict AS reviewed_channel",
            f"get(array({to_sql_literals(CHANNELS)}), {argmax_sql} - 1) AS predicted_channel",
            "1 / aggregate(scores, 0D, (sum, s) -> sum + exp(s - array_max(scores))) AS confidence",
            f"""(reviewed_channel != predicted_channel AND confidence >= {DISPUTE_CONFIDENCE})
                IS TRUE AS disputed""",
        )
    )


def _aggregate_source_clicks(clicks: DataFrame, ads: DataFrame) -> DataFrame:
    """Return each source's `clicks` and its top `platform`, if that has over a third of them."""
    campaign_platforms = ads.groupBy(col("campaign_id").alias("utm_campaign")).agg(
        *exprs(owner="if(min(channel) = max(channel), min(channel), NULL)")
    )
    click_counts = (
        clicks.filter("utm_source IS NOT NULL")
        .selectExpr(
            "click_id", f"{clean_source('utm_source')} AS utm_source", "utm_campaign"
        )
        .distinct()
        .groupBy("utm_source", "utm_campaign")
        .agg(*null_safe_sums(clicks="1"))
    )
    top_platform_sql = "max(struct(clicks, owner)) FILTER (WHERE owner IS NOT NULL)"
    return (
        materialize(click_counts, "tags")
        .join(materialize(campaign_platforms, "owners"), "utm_campaign", "left")
        .groupBy("utm_source", "owner")
        .agg(*null_safe_sums("clicks"))
        .groupBy("utm_source")
        .agg(*null_safe_sums("clicks"), *exprs(top=top_platform_sql))
        .selectExpr(
            "utm_source",
            "clicks",
            "if(3 * top.clicks > clicks, top.owner, '') platform",
        )
    )

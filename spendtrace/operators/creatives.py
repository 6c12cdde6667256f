"""Ad creative performance, relative to the campaign and by creative age."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendtrace.functions import metrics
from spendtrace.functions.amounts import safe_divide, to_amount, null_safe_sums
from spendtrace.functions.columns import exprs
from spendtrace.operators.skew import with_group_aggregates
from spendtrace.storage.scratch import materialize

_CAMPAIGN_KEY = ("platform", "campaign_id")
_CREATIVE_KEY = (*_CAMPAIGN_KEY, "creative_id")
_AMOUNTS = ("spend", "conversions", "conversion_value")
_MEASURES = ("spend", "impressions", "clicks", "conversions", "conversion_value")


def stage_creatives(raw: DataFrame) -> DataFrame:
    """Drop exact duplicates and cast amounts to decimals. Other rows sharing a key are additive."""
    return raw.distinct().withColumns(
        {name: expr(to_amount(name)) for name in _AMOUNTS}
    )


def creative_performance(creative_days: DataFrame) -> DataFrame:
    """Compute each creative's lifetime metrics, share of campaign spend and relative CTR."""
    date_range = exprs(first_day="min(report_date)", last_day="max(report_date)")
    totals = creative_days.groupBy(*_CREATIVE_KEY).agg(
        *date_range, *null_safe_sums(*_MEASURES)
    )
    creatives = materialize(totals, "creatives")
    campaign_sums = {
        f"campaign_{m}": ("sum", m) for m in ("spend", "impressions", "clicks")
    }
    campaign_ctr = safe_divide("campaign_clicks", "campaign_impressions").alias(
        "campaign_ctr"
    )
    enriched = with_group_aggregates(
        creatives, _CAMPAIGN_KEY, "creative_id", **campaign_sums
    )
    return enriched.select("*", metrics.ctr(), campaign_ctr).select(
        *creatives.columns,
        "ctr",
        metrics.cpa("conversions"),
        metrics.platform_roas("conversion_value"),
        safe_divide("spend", "campaign_spend").alias("spend_share"),
        safe_divide("ctr", "campaign_ctr").alias("ctr_index"),
    )


def creative_fatigue(creative_days: DataFrame) -> DataFrame:
    """Compute CTR and ROAS per platform and creative age in weeks."""
    launch_date = f"min(report_date) OVER (PARTITION BY {', '.join(_CREATIVE_KEY)})"
    # Pre-aggregate to one row per creative and day to bound the window partition size.
    age_totals = (
        creative_days.groupBy(*_CREATIVE_KEY, "report_date")
        .agg(*null_safe_sums(*_MEASURES))
        .selectExpr(
            "*", f"int(datediff(report_date, {launch_date}) div 7) AS age_weeks"
        )
        .groupBy(*_CREATIVE_KEY, "age_weeks")
        .agg(*null_safe_sums(*_MEASURES))
        .groupBy("platform", "age_weeks")
        .agg(*null_safe_sums(*_MEASURES, creatives="1"))
    )
    columns = ("platform", "age_weeks", "creatives", "impressions", "clicks", "spend")
    rates = age_totals.select(
        *columns, metrics.ctr(), metrics.platform_roas("conversion_value")
    )
    launch_ctr = "first(ctr) OVER (PARTITION BY platform ORDER BY age_weeks)"
    return rates.withColumn("ctr_vs_launch", safe_divide("ctr", launch_ctr))

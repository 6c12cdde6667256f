"""Campaign-level marts and monitors.

Unless noted otherwise, functions expect current campaign-days: at most one row per campaign and
calendar day. This bounds the size of every window partitioned by campaign.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    broadcast,
    explode,
    expr,
    isnull,
    sort_array,
)

from spendtrace.functions import metrics
from spendtrace.functions.actions import action_types, action_value
from spendtrace.functions.amounts import (
    median_of_sorted,
    overflow_safe_sums,
    safe_divide,
    null_safe_sums,
)
from spendtrace.functions.dates import month_start
from spendtrace.functions.frames import block_filter_pushdown
from spendtrace.operators.skew import with_group_aggregates
from spendtrace.operators.staging import AD_MEASURES, CAMPAIGN_KEY, CAMPAIGN_DAY_KEY
from spendtrace.operators.versions import latest
from spendtrace.sources.landed import LANDING_ORDER
from spendtrace.storage.scratch import materialize

_CAMPAIGN_WINDOW = "PARTITION BY channel, campaign_id"
_CAMPAIGN_DATE_WINDOW = f"{_CAMPAIGN_WINDOW} ORDER BY date_day"


def campaign_monthly(campaign_days: DataFrame) -> DataFrame:
    """Compute monthly spend, platform results and efficiency per campaign, using its latest name."""
    monthly_totals = materialize(_aggregate_campaign_months(campaign_days), "months")
    channel_spend = monthly_totals.groupBy("month", "channel").agg(
        *null_safe_sums(channel_spend="spend")
    )
    # Small enough to broadcast: one row per calendar month and platform.
    return monthly_totals.join(broadcast(channel_spend), ["month", "channel"]).select(
        *monthly_totals.columns,
        metrics.ctr(),
        metrics.cpc(),
        metrics.cpa(),
        metrics.platform_roas(),
        safe_divide("spend", "channel_spend").alias("spend_share"),
    )


def top_campaigns(campaign_days: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` best and worst campaigns per month and platform.

    Campaigns with positive spend are ranked by platform-reported conversion value minus spend.
    """
    rank_window = """
        PARTITION BY month, channel, side
        ORDER BY if(side = 'best', -net_value, net_value), campaign_id
    """
    # Spark applies the rank limit before the shuffle, so each task sends only its local top N.
    ranked = (
        _aggregate_campaign_months(campaign_days)
        .filter("spend > 0")
        .selectExpr("*", "platform_conversion_value - spend AS net_value")
        .selectExpr("*", "explode(array('best', 'worst')) AS side")
        .selectExpr("*", f"row_number() OVER ({rank_window}) AS place")
        .filter(f"place <= {top_n:d}")
    )
    output_cols = ("month", "channel", "side", "place", "campaign_id", "campaign_name")
    return ranked.select(*output_cols, "spend", metrics.platform_roas(), "net_value")


def name_history(campaign_days: DataFrame) -> DataFrame:
    """Build a Type 2 SCD history of campaign names; `valid_to` is exclusive."""
    return (
        campaign_days.filter("campaign_name IS NOT NULL")
        .selectExpr(
            "*", f"lag(campaign_name) OVER ({_CAMPAIGN_DATE_WINDOW}) AS former_name"
        )
        .filter("campaign_name IS DISTINCT FROM former_name")
        .selectExpr(
            *CAMPAIGN_KEY,
            f"row_number() OVER ({_CAMPAIGN_DATE_WINDOW}) AS version",
            "campaign_name",
            "date_day AS valid_from",
            f"lead(date_day) OVER ({_CAMPAIGN_DATE_WINDOW}) AS valid_to",
        )
        .withColumn("is_current", isnull("valid_to"))
    )


def find_date_gaps(ads: DataFrame) -> DataFrame:
    """Find missing date ranges between each campaign's first and last day. Allows duplicates."""
    next_day = f"lead(date_day) OVER ({_CAMPAIGN_DATE_WINDOW})"
    return (
        ads.select(*CAMPAIGN_DAY_KEY)
        .distinct()
        .dropna()
        .selectExpr(
            *CAMPAIGN_KEY, "date_day + 1 AS gap_start", f"{next_day} - 1 AS gap_end"
        )
        .selectExpr("*", "datediff(gap_end, gap_start) + 1 AS missing_days")
        .filter("missing_days > 0")
    )


def spend_anomalies(
    campaign_days: DataFrame,
    lookback_days: int = 28,
    min_history: int = 7,
    factor: int = 3,
) -> DataFrame:
    """Find campaign-days whose spend is more than `factor` times above or below trailing median."""
    lookback_window = f"""
        {_CAMPAIGN_WINDOW} ORDER BY unix_date(date_day)
        RANGE BETWEEN {lookback_days:d} PRECEDING AND 1 PRECEDING
    """
    direction = f"""
        CASE WHEN spend > baseline * {factor} THEN 'spike'
             WHEN spend * {factor} < baseline THEN 'drop' END AS direction
    """
    classified = (
        campaign_days.filter("spend IS NOT NULL")
        .selectExpr(
            *CAMPAIGN_DAY_KEY,
            "spend",
            f"collect_list(spend) OVER ({lookback_window}) AS history",
        )
        .filter(f"size(history) >= {min_history:d}")
        .withColumn("history", sort_array("history"))
        .withColumn("baseline", median_of_sorted("history"))
        .selectExpr(
            "* EXCEPT (history)", "bigint(size(history)) AS history_days", direction
        )
    )
    return block_filter_pushdown(classified).filter(
        "baseline > 0 AND direction IS NOT NULL"
    )


def action_costs(meta_records: DataFrame) -> DataFrame:
    """Compute the count, value and cost of each action type per campaign.

    Expects valid Meta records with their action lists, and uses the latest per campaign and day.
    """
    # Put each record's spend on one extra row with a null action type so it is counted only once.
    types = array_append(action_types("actions", "action_values"), expr("string(NULL)"))
    measures = overflow_safe_sums(
        action_count="counted",
        action_value="valued",
        own_spend="if(action_type IS NULL, spend, 0)",
    )
    action_totals = materialize(
        latest(meta_records, ["date_start", "campaign_id"], LANDING_ORDER)
        .withColumn("action_type", explode(types))
        .withColumn("counted", action_value("actions", "action_type"))
        .withColumn("valued", action_value("action_values", "action_type"))
        .groupBy("campaign_id", "action_type")
        .agg(*measures),
        "actions",
    )
    return (
        with_group_aggregates(
            action_totals, ["campaign_id"], "action_type", spend=("sum", "own_spend")
        )
        .filter("action_type IS NOT NULL")
        .drop("own_spend")
        .withColumn("cost_per_action", safe_divide("spend", "action_count"))
    )


def _aggregate_campaign_months(campaign_days: DataFrame) -> DataFrame:
    date_if_named = "if(campaign_name IS NOT NULL, date_day, NULL)"
    latest_name = expr(
        f"max_by(campaign_name, {date_if_named}) OVER ({_CAMPAIGN_WINDOW})"
    )
    return (
        campaign_days.withColumns(
            {"month": month_start("date_day"), "campaign_name": latest_name}
        )
        .groupBy("month", *CAMPAIGN_KEY, "campaign_name")
        .agg(*null_safe_sums(*AD_MEASURES, active_days="int(spend > 0)"))
    )

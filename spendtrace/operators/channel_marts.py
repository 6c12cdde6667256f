"""Channel and blended marts of daily spend and revenue.

Each ad row, order and first order contributes to the measures of one channel-day. All three inputs
are aggregated to channel-day grain before being combined, which avoids large joins. The measures
are fully additive, so the incremental jobs reuse this code.
"""

from pyspark.sql import DataFrame

from spendtrace.functions import metrics
from spendtrace.functions.amounts import null_safe_sums
from spendtrace.functions.channels import is_paid
from spendtrace.functions.columns import grain_key
from spendtrace.functions.frames import union_all
from spendtrace.operators.customers import first_orders
from spendtrace.operators.staging import AD_MEASURES

CHANNEL_DAY_KEY = ("date_day", "channel")
ORDER_MEASURES = ("orders", "revenue", "new_customers", "new_customer_revenue")
ADDITIVE_COLUMNS = ("ad_rows", *AD_MEASURES, *ORDER_MEASURES)

_ORDER_GROUP_EXPRS = ("order_date AS date_day", "channel", "false AS undated_ads")


def ad_contributions(ads: DataFrame, *carry: str) -> DataFrame:
    """Project each staged ad row to its channel-day key and additive measures."""
    group_exprs = (*CHANNEL_DAY_KEY, "date_day IS NULL AS undated_ads")
    return ads.selectExpr(*group_exprs, "1L AS ad_rows", *AD_MEASURES, *carry)


def order_contributions(orders: DataFrame, *carry: str) -> DataFrame:
    """Project each staged order to its order date, order channel and additive measures."""
    return orders.selectExpr(*_ORDER_GROUP_EXPRS, "1L AS orders", "revenue", *carry)


def acquisition_contributions(firsts: DataFrame, *carry: str) -> DataFrame:
    """Project each customer's first order to its channel-day key and new-customer measures."""
    measures = ("1L AS new_customers", "revenue AS new_customer_revenue")
    return firsts.selectExpr(*_ORDER_GROUP_EXPRS, *measures, *carry)


def sum_by_channel_day(*contributions: DataFrame) -> DataFrame:
    """Sum contributions, or previously aggregated totals, by channel-day.

    This behaves like a full outer join with zeros for the missing side. As in a join, null dates
    do not match, so a channel's undated ads and undated orders stay on separate rows.
    """
    combined = union_all(contributions)
    measures = [name for name in ADDITIVE_COLUMNS if name in combined.columns]
    return combined.groupBy(*CHANNEL_DAY_KEY, "undated_ads").agg(
        *null_safe_sums(*measures)
    )


def ad_totals(ads: DataFrame) -> DataFrame:
    """Count staged ad rows and sum their measures by channel-day."""
    return sum_by_channel_day(ad_contributions(ads))


def order_totals(orders: DataFrame) -> DataFrame:
    """Count orders and sum revenue by order date and order channel."""
    return sum_by_channel_day(order_contributions(orders))


def build_channel_mart(channel_totals: DataFrame, *carry: str) -> DataFrame:
    """Select the mart's key, measures and ratio metrics from aggregated totals."""
    return channel_totals.select(
        grain_key(*CHANNEL_DAY_KEY).alias("channel_day_id"),
        *CHANNEL_DAY_KEY,
        *AD_MEASURES,
        *ORDER_MEASURES,
        metrics.ctr(),
        metrics.cpc(),
        metrics.platform_roas(),
        metrics.attributed_roas(),
        metrics.cac(),
        *carry,
    )


def spend_and_sales(ads: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute channel totals without new-customer measures, the only ones needing a large shuffle."""
    return sum_by_channel_day(ad_totals(ads), order_totals(orders))


def channel_daily(ads: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare spend and platform-reported results with shop revenue, per channel and day.

    Each order is attributed to its own channel, not to its customer's acquisition channel.
    """
    acquisitions = sum_by_channel_day(acquisition_contributions(first_orders(orders)))
    return build_channel_mart(
        sum_by_channel_day(ad_totals(ads), order_totals(orders), acquisitions)
    )


def blended_daily(channel_days: DataFrame) -> DataFrame:
    """Compute daily totals across all channels, with marketing efficiency ratio and blended CAC."""
    measures = null_safe_sums(
        total_spend="spend",
        total_revenue="revenue",
        total_orders="orders",
        new_customers="new_customers",
        paid_new_customers="if(is_paid, new_customers, 0)",
    )
    daily_totals = (
        channel_days.withColumn("is_paid", is_paid("channel"))
        .groupBy("date_day")
        .agg(*measures)
    )
    return daily_totals.select(
        "*", metrics.mer("total_revenue", "total_spend"), metrics.blended_cac()
    )

"""Return on ad spend (ROAS) with refunds attributed to their original sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from spendtrace.functions.amounts import safe_divide, null_safe_sums
from spendtrace.functions.columns import exprs
from spendtrace.functions.frames import union_all
from spendtrace.operators.trends import monthly_spend
from spendtrace.operators.versions import current_orders

# A refund is a separate order row whose ID is the original sale's ID plus this suffix.
REFUND_SUFFIX = "-R"


def refund_adjusted_roas(
    ads: DataFrame, stamped_orders: DataFrame, suffix: str = REFUND_SUFFIX
) -> DataFrame:
    """Compute sales, refunds, and gross and net ROAS by month and channel of the original sale.

    The channel mart records a refund on the refund date, which overstates the month of the sale.
    Here a refund stays in its own month only if its sale is missing or undated. Both sides are
    deduplicated to their current version by sale ID, so the join needs no additional shuffle.
    """
    is_refund = col("order_id").endswith(suffix)
    sale_id = expr(f"left(order_id, length(order_id) - {len(suffix)})")
    sales = current_orders(stamped_orders.filter(~is_refund)).filter(
        "order_date IS NOT NULL"
    )
    refunds = current_orders(
        stamped_orders.filter(is_refund).withColumn("order_id", sale_id)
    )
    group_keys = exprs(
        month="trunc(coalesce(sale.order_date, refund.order_date), 'month')",
        channel="coalesce(sale.channel, refund.channel)",
    )
    measures = {
        "sales": "int(sale.versions > 0)",
        "refunded_sales": "int(sale.versions > 0 AND refund.versions > 0)",
        "gross_revenue": "sale.revenue",
        "refunded_revenue": "-refund.revenue",
    }
    monthly_sales = (
        sales.alias("sale")
        .join(refunds.alias("refund"), "order_id", "full")
        .groupBy(*group_keys)
        .agg(*null_safe_sums(**measures))
        .filter("month IS NOT NULL")
    )
    return (
        union_all([monthly_spend(ads), monthly_sales])
        .groupBy("month", "channel")
        .agg(*null_safe_sums("spend", *measures))
        .withColumns(
            {
                "refund_rate": safe_divide("refunded_sales", "sales"),
                "gross_roas": safe_divide("gross_revenue", "spend"),
                "net_roas": safe_divide("gross_revenue - refunded_revenue", "spend"),
            }
        )
    )

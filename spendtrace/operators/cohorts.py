"""Cohort analysis: customers grouped by the period and channel of their first order.

Windows are partitioned by cohort, so each partition has at most one row per calendar period.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnotnull

from spendtrace.functions import metrics
from spendtrace.functions.amounts import zero_if_null, safe_divide, null_safe_sums
from spendtrace.functions.channels import is_paid
from spendtrace.functions.columns import exprs, grain_key
from spendtrace.functions.dates import calendar_months_between, month_start
from spendtrace.operators.customers import (
    customer_timeline,
    dated_customer_orders,
    is_first_in_period,
)

COHORT_KEY = ("cohort_month", "acquisition_channel")
AGE_COLUMN = "months_since_first_order"
# Sort each cohort by ascending age. Undated orders have a null age and sort last.
COHORT_AGE_WINDOW = (
    f"PARTITION BY cohort_month, acquisition_channel ORDER BY {AGE_COLUMN} NULLS LAST"
)


def assign_cohorts(purchases: DataFrame) -> DataFrame:
    """Add the cohort month and age at `order_date`, dropping rows with no `first_order_date`."""
    age = calendar_months_between("order_date", "first_order_date")
    return purchases.filter("first_order_date IS NOT NULL").withColumns(
        {"cohort_month": month_start("first_order_date"), AGE_COLUMN: age}
    )


def cohort_activity(orders: DataFrame) -> DataFrame:
    """Count distinct non-null customers and sum revenue for each cohort and age with orders."""
    is_counted = is_first_in_period("month") & isnotnull("customer_id")
    return (
        assign_cohorts(customer_timeline(orders))
        .groupBy(*COHORT_KEY, AGE_COLUMN)
        .agg(
            count_if(is_counted).alias("active_customers"),
            F.sum("revenue").alias("revenue"),
        )
    )


def build_cohort_mart(activity: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build the cohort mart. Cohort size is taken from age 0, when every member is active."""
    cumulative_window = f"{COHORT_AGE_WINDOW} ROWS UNBOUNDED PRECEDING"
    cumulative = activity.selectExpr(
        *COHORT_KEY,
        AGE_COLUMN,
        f"first(active_customers) OVER ({cumulative_window}) AS cohort_size",
        "active_customers",
        "revenue",
        f"sum(revenue) OVER ({cumulative_window}) AS cumulative_revenue",
        *passthrough_columns,
    )
    return cumulative.select(
        grain_key(*COHORT_KEY, AGE_COLUMN).alias("cohort_key"),
        "*",
        metrics.retention_rate(),
        metrics.cumulative_ltv_per_customer(),
    )


def cohort_ltv(orders: DataFrame) -> DataFrame:
    """Compute retention and lifetime value per cohort and age, omitting months without orders."""
    return build_cohort_mart(cohort_activity(orders))


def cohort_ltv_dense(cohorts: DataFrame) -> DataFrame:
    """Fill in every cohort age up to the latest month, forward-filling cumulative values."""
    dated_cohorts = cohorts.filter(f"{AGE_COLUMN} IS NOT NULL")
    latest_month = dated_cohorts.selectExpr(
        f"max(add_months(cohort_month, {AGE_COLUMN}))"
    ).scalar()
    filled = (
        dated_cohorts.withColumn("latest_month", latest_month)
        .withColumn(
            "final_age", calendar_months_between("latest_month", "cohort_month")
        )
        .selectExpr(
            "*",
            f"coalesce(lead({AGE_COLUMN}) OVER ({COHORT_AGE_WINDOW}) - 1, final_age) AS holds_until",
        )
        .selectExpr(
            "*",
            f"posexplode(sequence({AGE_COLUMN}, holds_until)) AS (quiet_months, age)",
        )
        .selectExpr(
            *COHORT_KEY,
            f"age AS {AGE_COLUMN}",
            "cohort_size",
            "if(quiet_months = 0, active_customers, 0) AS active_customers",
            "if(quiet_months = 0, coalesce(revenue, 0), 0) AS revenue",
            "coalesce(cumulative_revenue, 0) AS cumulative_revenue",
        )
    )
    return filled.select(
        "*", metrics.retention_rate(), metrics.cumulative_ltv_per_customer()
    )


def cac_payback(cohorts: DataFrame, ads: DataFrame) -> DataFrame:
    """Compute each paid cohort's LTV-to-CAC ratio and payback month from its cohort-month spend."""
    cohort_keys = exprs(
        cohort_month="trunc(date_day, 'month')", acquisition_channel="channel"
    )
    payback_aggs = exprs(
        ltv_to_date=f"max_by(cumulative_ltv_per_customer, {AGE_COLUMN})",
        payback_month=f"min({AGE_COLUMN}) FILTER (WHERE cumulative_revenue >= spend)",
    )
    return (
        cohorts.filter(is_paid("acquisition_channel") & isnotnull(AGE_COLUMN))
        .join(
            ads.groupBy(*cohort_keys).agg(*null_safe_sums("spend")),
            list(COHORT_KEY),
            "left",
        )
        .withColumn("spend", zero_if_null("spend"))
        .groupBy(*COHORT_KEY, "spend", "cohort_size")
        .agg(metrics.cac("cohort_size"), *payback_aggs)
        .withColumn("ltv_to_cac", safe_divide("ltv_to_date", "cac"))
        .selectExpr("* EXCEPT (payback_month)", "payback_month")
    )


def weekly_retention(orders: DataFrame) -> DataFrame:
    """Count active customers per first-order week, acquisition channel and age in weeks.

    The window that assigns cohorts also identifies each customer's first order of each week.
    Counting those orders is exact, and cheaper than an approximate distinct count per group.
    """
    group_keys = exprs(
        cohort_week="trunc(first_order_date, 'week')",
        acquisition_channel="acquisition_channel",
        weeks_since_first_order="int(datediff(order_date, trunc(first_order_date, 'week')) div 7)",
    )
    cohort_window = (
        "PARTITION BY cohort_week, acquisition_channel ORDER BY weeks_since_first_order"
    )
    return (
        customer_timeline(dated_customer_orders(orders))
        .filter(is_first_in_period("week"))
        .groupBy(*group_keys)
        .agg(count("*").alias("active_customers"))
        .selectExpr(
            "*", f"first(active_customers) OVER ({cohort_window}) AS cohort_size"
        )
        .select("*", metrics.retention_rate())
    )

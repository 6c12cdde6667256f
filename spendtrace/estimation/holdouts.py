"""Ad incrementality, measured with randomized holdout experiments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from spendtrace.functions.columns import exprs

TEST_KEY_COLUMNS = ("platform", "start_date", "end_date")


def compute_holdout_lift(members: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Estimate the exposed group's incremental orders and revenue over the holdout, per test.

    A member's orders are all sales to their customer id during the test, across all channels.
    Estimates and standard errors are null unless both groups have at least two members.
    """
    # Members with the same customer id (or none) share an outcome, so aggregate to a weighted row.
    weighted_members = (
        members.select("member_id", *TEST_KEY_COLUMNS, "held_out", "customer_id")
        .distinct()
        .groupBy(*TEST_KEY_COLUMNS, "held_out", "customer_id")
        .agg(*exprs(members="count(*)"))
    )
    daily_sales = (
        current_orders.filter("revenue > 0")
        .groupBy(col("customer_id").alias("buyer"), "order_date")
        .agg(*exprs(orders="count(*)", revenue="sum(revenue)"))
    )
    join_condition = expr(
        "buyer = customer_id AND order_date BETWEEN start_date AND end_date"
    )
    outcomes = (
        weighted_members.join(daily_sales, join_condition, "left")
        .groupBy(weighted_members.columns)
        .agg(
            *exprs(
                orders="coalesce(sum(orders), 0)", revenue="coalesce(sum(revenue), 0)"
            )
        )
    )
    moments_by_test = (
        _compute_group_moments(outcomes)
        .groupBy(*TEST_KEY_COLUMNS)
        .agg(
            *exprs(
                exposed="first(moments) FILTER (WHERE NOT held_out)",
                holdout="first(moments) FILTER (WHERE held_out)",
            )
        )
    )
    count_exprs = (
        f"coalesce({group}.{field}, 0) AS {group}_{field}"
        for group in ("exposed", "holdout")
        for field in ("members", "orders")
    )
    return moments_by_test.selectExpr(
        *TEST_KEY_COLUMNS,
        *count_exprs,
        *_lift_estimate_sql("orders"),
        *_lift_estimate_sql("revenue"),
    )


def _compute_group_moments(outcomes: DataFrame) -> DataFrame:
    """Compute member counts, metric totals and sums of squared deviations per test and group.

    Spark has no weighted variance, and a raw sum of squares risks catastrophic cancellation.
    Instead, stratify rows by weight, use the built-in variance within each of the few strata, and
    add the between-strata component.
    """
    group_window = f"OVER (PARTITION BY {', '.join(TEST_KEY_COLUMNS)}, held_out)"
    stratum_aggs = {}
    group_means = {}
    moment_exprs = ["sum(size) AS members"]
    for metric in ("orders", "revenue"):
        stratum_aggs[metric] = f"sum({metric}) * members"
        stratum_aggs[f"{metric}_variance"] = f"var_pop({metric})"
        group_means[f"{metric}_mean"] = (
            f"double(sum({metric}) {group_window}) / sum(size) {group_window}"
        )
        mean_sq_deviation = (
            f"{metric}_variance + pow(double({metric}) / size - {metric}_mean, 2)"
        )
        moment_exprs += [
            f"sum({metric}) AS {metric}",
            f"sum(size * ({mean_sq_deviation})) AS {metric}_spread",
        ]
    return (
        outcomes.groupBy(*TEST_KEY_COLUMNS, "held_out", "members")
        .agg(*exprs(size="count(*) * members", **stratum_aggs))
        .select("*", *exprs(**group_means))
        .groupBy(*TEST_KEY_COLUMNS, "held_out")
        .agg(*exprs(moments=f"struct({', '.join(moment_exprs)})"))
    )


def _lift_estimate_sql(metric: str) -> list[str]:
    """Return SQL for the difference in means and its standard error, scaled by exposed members."""
    groups = ("exposed", "holdout")
    difference = " - ".join(f"double({g}.{metric}) / {g}.members" for g in groups)
    variance = " + ".join(
        f"{g}.{metric}_spread / ({g}.members - 1) / {g}.members" for g in groups
    )
    template = "if(exposed.members > 1 AND holdout.members > 1, exposed.members * ({}), NULL) AS {}"
    return [
        template.format(difference, f"incremental_{metric}"),
        template.format(f"sqrt({variance})", f"{metric}_error"),
    ]

"""Short-term forecasts of daily revenue per channel."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, weekday

from spendtrace.functions.amounts import zero_if_null
from spendtrace.functions.channels import CHANNELS
from spendtrace.functions.columns import exprs
from spendtrace.operators.channel_marts import CHANNEL_DAY_KEY, order_totals
from spendtrace.session import create_literal_df
from spendtrace.storage.scratch import materialize

BASELINE_WEEKS = 4


def forecast_revenue(
    orders: DataFrame,
    start_date: date,
    horizon_days: int = 28,
    level_half_life_weeks: float = 2,
    weekday_half_life_weeks: float = 12,
) -> DataFrame:
    """Forecast daily revenue per channel from `start_date`, using only earlier orders.

    Uses exponential smoothing over whole weeks. The level tracks recent weeks, while day-of-week
    offsets adapt slowly because they are noisy and rarely change. The output also includes actual
    revenue and a naive baseline: the mean of the same weekday over the last four weeks.
    """
    daily_revenue = materialize(
        order_totals(orders).select(*CHANNEL_DAY_KEY, "revenue"), "daily"
    )
    history = (
        daily_revenue.filter(col("date_day") < start_date)
        .selectExpr(
            "*", f"(datediff(DATE '{start_date}', date_day) - 1) div 7 AS weeks_back"
        )
        .selectExpr("*", "max(weeks_back) OVER (PARTITION BY channel) + 1 AS weeks")
    )
    mean_exprs = exprs(
        baseline=f"double(sum(if(weeks_back < {BASELINE_WEEKS}, revenue, 0))) / {BASELINE_WEEKS}",
        fast=_smoothed_mean_sql(level_half_life_weeks),
        slow=_smoothed_mean_sql(weekday_half_life_weeks),
    )
    weekday_means = history.groupBy(
        "channel", weekday("date_day").alias("weekday")
    ).agg(*mean_exprs)
    # Level plus weekday offset equals the weekday's slow-moving mean plus the level shift.
    level_shifts = weekday_means.groupBy("channel").agg(
        *exprs(shift="sum(fast - slow) / 7")
    )

    horizon = [
        (start_date + timedelta(offset), channel)
        for offset in range(horizon_days)
        for channel in CHANNELS
    ]
    return (
        create_literal_df(orders.sparkSession, horizon, "date_day date, channel string")
        .withColumn("weekday", weekday("date_day"))
        .join(daily_revenue, list(CHANNEL_DAY_KEY), "left")
        .join(weekday_means, ["channel", "weekday"], "left")
        .join(level_shifts, "channel", "left")
        .select(
            *CHANNEL_DAY_KEY,
            zero_if_null("revenue").alias("actual_revenue"),
            zero_if_null("baseline").alias("baseline_revenue"),
            F.round(zero_if_null("slow") + zero_if_null("shift"), 2).alias(
                "forecast_revenue"
            ),
        )
    )


def _smoothed_mean_sql(half_life_weeks: float) -> str:
    """Return SQL for an exponentially weighted mean over all weeks, treating missing days as 0."""
    decay = f"double({0.5 ** (1 / half_life_weeks)!r})"
    weight = f"pow({decay}, weeks_back) * (1 - {decay}) / (1 - pow({decay}, weeks))"
    return f"sum(double(revenue) * {weight})"

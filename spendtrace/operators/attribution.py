"""Rule-based attribution of orders to the web sessions that led to them.

Throughout this module, `orders` holds the current version of each order: one row per order id.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    inline,
    isnotnull,
    lit,
    struct,
)

from spendtrace.functions import metrics
from spendtrace.functions.amounts import null_safe_sums
from spendtrace.functions.channels import CHANNELS, is_paid
from spendtrace.functions.columns import exprs
from spendtrace.functions.dates import MICROS_PER_DAY, utc_date
from spendtrace.functions.frames import union_all
from spendtrace.operators.journeys import JOURNEY_KEY, first_last_touch_aggregates
from spendtrace.operators.staging import CAMPAIGN_KEY
from spendtrace.session import create_literal_df

UNTRACKED = "untracked"

# The share of an order that each model credits to one `part` of its journey.
_MODEL_SHARES = {
    "first": "has_first",
    "last": "has_last",
    "linear": "part.sessions / sessions",
    "position": """
        if(
            sessions > 2,
            0.4D * (has_first + has_last)
                + 0.2D * (part.sessions - has_first - has_last) / (sessions - 2),
            part.sessions / sessions
        )
    """,
    "decay": "part.weight * pow(2, part.era - last_era) / weight",
}


def multi_touch_attribution(
    orders: DataFrame, touches: DataFrame, half_life_days: float = 7
) -> DataFrame:
    """Attribute orders and revenue to channels by first, last, linear, position and decay models."""
    credits = (
        orders.join(
            _summarize_order_journeys(touches, half_life_days), "order_id", "left"
        )
        .withColumn("part", explode_outer("parts"))
        .selectExpr(
            "*",
            "double(part.first_session = first_session) AS has_first",
            "double(part.last_session = last_session) AS has_last",
        )
        .selectExpr(
            f"coalesce(part.channel, '{UNTRACKED}') AS channel",
            "double(revenue) AS revenue",
            *(
                f"if(part IS NULL, 1, {share}) AS {m}_share"
                for m, share in _MODEL_SHARES.items()
            ),
        )
    )
    all_channels = create_literal_df(
        orders.sparkSession,
        [(channel,) for channel in (*CHANNELS, UNTRACKED)],
        "channel string",
    )
    model_aggregates = [
        struct(
            lit(model).alias("model"),
            *null_safe_sums(
                orders=f"{model}_share", revenue=f"{model}_share * revenue"
            ),
        )
        for model in _MODEL_SHARES
    ]
    return (
        union_all([credits, all_channels])
        .groupBy("channel")
        .agg(array(*model_aggregates).alias("models"))
        .select("channel", inline("models"))
        .select("model", "channel", "orders", "revenue")
    )


def last_paid_touch(
    orders: DataFrame, sessions: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Join each order to its customer's latest paid session in the lookback window, if any.

    This is an as-of join. A customer's last paid session of each day is valid until the next day
    with a paid session or the end of the lookback, so validity periods never overlap. The join key
    is customer and week: each order is compared with at most eight periods, and a high-volume
    customer's orders are spread across weeks to limit skew.
    """
    next_day = "lead(touch_day) OVER (PARTITION BY touched ORDER BY touch_day)"
    weeks = "sequence(trunc(touch_day, 'week'), until, INTERVAL 7 DAY)"
    validity_periods = (
        sessions.filter(is_paid("channel") & isnotnull("customer_id"))
        .groupBy(
            *exprs(touched="customer_id"), utc_date("started_at").alias("touch_day")
        )
        .agg(*exprs(touch="max(struct(started_at, session_id, channel, utm_campaign))"))
        .selectExpr(
            "*", f"least(touch_day + {lookback_days:d}, {next_day} - 1) AS until"
        )
        .selectExpr("*", f"explode({weeks}) AS week")
    )
    join_conditions = exprs(
        "customer_id = touched",
        "trunc(order_date, 'week') = week",
        "order_date BETWEEN touch_day AND until",
    )
    return orders.join(validity_periods, join_conditions, "left").selectExpr(
        "order_id",
        "order_date",
        "revenue",
        "channel AS order_channel",
        "touch.session_id",
        "touch.channel AS touch_channel",
        "touch.utm_campaign AS touch_campaign",
        "datediff(order_date, touch_day) AS days_before",
    )


def campaign_attributed_roas(
    campaign_days: DataFrame, orders: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compare platform-reported and attributed ROAS per campaign over the sessions' date range."""
    date_range = sessions.select(
        utc_date("min(started_at)"), utc_date("max(started_at)")
    ).first()
    date_bounds = [lit(bound).cast("date") for bound in date_range]
    reported = campaign_days.filter(col("date_day").between(*date_bounds)).select(
        *CAMPAIGN_KEY, "spend", "platform_conversion_value"
    )
    attributed = (
        last_paid_touch(
            orders.filter(col("order_date").between(*date_bounds)), sessions
        )
        .filter("touch_campaign IS NOT NULL")
        .selectExpr(
            "touch_channel AS channel",
            "touch_campaign AS campaign_id",
            "1 AS traced_orders",
            "revenue AS traced_revenue",
        )
    )
    return (
        union_all([reported, attributed])
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            *null_safe_sums(
                "spend", "platform_conversion_value", "traced_orders", "traced_revenue"
            )
        )
        .select("*", metrics.platform_roas(), metrics.attributed_roas("traced_revenue"))
        .selectExpr("*", "spend > 0 AND traced_orders = 0 AS untraced")
    )


def _summarize_order_journeys(touches: DataFrame, half_life_days: float) -> DataFrame:
    """Return the earliest journey ending in each order id, aggregated into `parts`.

    A part groups a journey's sessions by channel and half-life time bucket (`era`), so even a
    crawler's journey has few parts. Its `weight` is relative to the start of its bucket, so it
    can be summed before the journey's end is known and never overflows.
    """
    half_lives = f"unix_micros(started_at) / double({half_life_days * MICROS_PER_DAY})"
    part_struct = """
        struct(
            channel, era, sessions, weight,
            first.session_id AS first_session, last.session_id AS last_session
        )
    """
    journey_struct = """
        struct(
            first.session_id AS first_session, last.session_id AS last_session,
            aggregate(parts, 0D, (sum, p) -> sum + p.weight * pow(2, p.era - last_era)) AS weight,
            last_era, sessions, parts
        )
    """
    journey_aggregates = exprs(
        first="min(first)",
        last="max(last)",
        last_era="max(era)",
        sessions="sum(sessions)",
        parts=f"collect_list({part_struct})",
    )
    earliest_journey = (
        f"min_by({journey_struct}, struct(last.started_at, visitor_id, journey_number))"
    )
    return (
        touches.selectExpr("*", f"floor({half_lives}) AS era")
        .groupBy(*JOURNEY_KEY, "channel", "era")
        .agg(
            *first_last_touch_aggregates(),
            *null_safe_sums(sessions="1", weight=f"pow(2, {half_lives} - era)"),
        )
        .groupBy(*JOURNEY_KEY)
        .agg(*journey_aggregates)
        .filter("last.order_id IS NOT NULL")
        .groupBy("last.order_id")
        .agg(*exprs(journey=earliest_journey))
        .select("order_id", "journey.*")
    )

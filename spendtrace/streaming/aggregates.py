"""Live tables maintained by stateful streaming aggregations.

Spark's state store holds the running aggregates, and each micro-batch emits only the updated keys.
Map-side partial aggregation keeps hot keys from overloading a task.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, date_add

from spendtrace.functions import metrics
from spendtrace.functions.amounts import AMOUNT_TOTAL_TYPE, safe_divide, null_safe_sums
from spendtrace.functions.columns import exprs
from spendtrace.functions.dates import utc_hour
from spendtrace.functions.frames import union_all
from spendtrace.incremental.job import IncrementalJob
from spendtrace.operators.customers import first_orders
from spendtrace.operators.staging import (
    CAMPAIGN_KEY,
    stage_ads,
    stage_orders,
    with_channel,
)


class LiveAggregate(IncrementalJob):
    """Base job that upserts a streaming aggregation into a table with a `schema` and `key`."""

    schema: str
    key: Sequence[str]
    reads_input_once = True

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._table = self.keyed_table("result", self.schema, self.key)

    @abstractmethod
    def aggregate(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    def revised_rows(self, batch: int, updates: DataFrame) -> DataFrame:
        """Return the rows to upsert for a batch. Defaults to the updated aggregates unchanged."""
        return updates

    def prepare(self, *streams: DataFrame) -> Sequence[DataFrame]:
        if not all(stream.isStreaming for stream in streams):
            raise ValueError(
                f"{type(self).__name__} keeps its state in a stream, and needs one"
            )
        return [self.aggregate(*streams)]

    def apply(self, batch: int, updates: DataFrame) -> None:
        if self._table.has(batch):
            # The state store only advances when a batch is executed, so a replay can't be skipped.
            updates.write.format("noop").mode("append").save()
        else:
            self._table.upsert(batch, self.revised_rows(batch, updates))

    def read(self) -> DataFrame:
        return self._table.read()


class FirstTouch(LiveAggregate):
    """Track each identified customer's first order, acquisition channel and lifetime totals."""

    key = ("customer_id",)
    schema = f"""
        customer_id string, first_order_id string, first_order_date date,
        acquisition_channel string, last_order_date date, orders bigint, revenue {AMOUNT_TOTAL_TYPE}
    """

    def aggregate(self, raw_orders: DataFrame) -> DataFrame:
        customers = first_orders(
            stage_orders(raw_orders).filter("customer_id IS NOT NULL"),
            last_order_date="max(order_date)",
            orders="count(*)",
            lifetime_revenue="coalesce(sum(revenue), 0)",
        )
        return customers.selectExpr(
            "customer_id",
            "order_id AS first_order_id",
            "order_date AS first_order_date",
            "channel AS acquisition_channel",
            "last_order_date",
            "orders",
            "lifetime_revenue AS revenue",
        )


class CampaignPacing(LiveAggregate):
    """Track each campaign's spend and platform-reported ROAS over rolling seven-day windows."""

    days = 7
    key = (*CAMPAIGN_KEY, "window_end")
    schema = f"""
        channel string, campaign_id string, window_end date, ad_rows bigint, spend {AMOUNT_TOTAL_TYPE},
        platform_conversion_value {AMOUNT_TOTAL_TYPE}, platform_roas double
    """

    def aggregate(self, raw_meta: DataFrame, raw_google: DataFrame) -> DataFrame:
        return (
            stage_ads(raw_meta, raw_google)
            .filter("date_day IS NOT NULL AND campaign_id IS NOT NULL")
            .selectExpr("*", f"explode(sequence(0, {self.days - 1})) AS days_to_end")
            .withColumn("window_end", date_add("date_day", "days_to_end"))
            .groupBy(*self.key)
            .agg(
                count("*").alias("ad_rows"),
                *null_safe_sums("spend", "platform_conversion_value"),
            )
            .select("*", metrics.platform_roas())
        )


class HourlyTraffic(LiveAggregate):
    """Count deduplicated sessions, sign-ins and checkouts per UTC hour and channel.

    `dropDuplicates` would shuffle every copy of a session to one task, so sessions are deduplicated
    by aggregation instead. A session is new if all its copies have the same batch timestamp.
    """

    key = ("hour_start", "channel")
    schema = """
        hour_start timestamp, channel string, sessions bigint, signed_in bigint, checkouts bigint,
        conversion_rate double
    """

    def aggregate(self, raw_sessions: DataFrame) -> DataFrame:
        return (
            with_channel(raw_sessions)
            .selectExpr("*", "current_timestamp() AS batch_time")
            .groupBy(
                "session_id",
                utc_hour("started_at").alias("hour_start"),
                "channel",
                *exprs(
                    is_signed_in="customer_id IS NOT NULL",
                    is_checkout="order_id IS NOT NULL",
                ),
            )
            .agg(*exprs(is_new="min(batch_time) = max(batch_time)"))
        )

    def revised_rows(self, batch: int, updates: DataFrame) -> DataFrame:
        new_sessions = updates.filter("is_new").selectExpr(
            "*",
            "1 AS sessions",
            "int(is_signed_in) AS signed_in",
            "int(is_checkout) AS checkouts",
        )
        return (
            union_all([self._table.read(batch - 1), new_sessions])
            .groupBy(*self.key)
            .agg(
                *null_safe_sums(
                    "sessions", "signed_in", "checkouts", arrivals="int(is_new)"
                )
            )
            .filter("arrivals > 0")
            .withColumn("conversion_rate", safe_divide("checkouts", "sessions"))
        )

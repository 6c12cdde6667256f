"""Incremental maintenance of the channel, blended and cohort marts.

A mart is a sum over campaign-days, orders or customers. Each batch subtracts the row versions it
retracts and adds the new ones, so its cost scales with the batch size. A customer's other orders
are looked up only if the batch retracted their first order.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, inline, lit, struct

from spendtrace.functions.amounts import AMOUNT_TYPE, AMOUNT_TOTAL_TYPE, null_safe_sums
from spendtrace.functions.frames import union_all
from spendtrace.incremental.histories import CustomerHistories
from spendtrace.incremental.job import IncrementalJob, to_signed_deltas
from spendtrace.incremental.versioned import StoredCampaignDays, StoredOrders
from spendtrace.operators import channel_marts
from spendtrace.operators.channel_marts import (
    ADDITIVE_COLUMNS,
    CHANNEL_DAY_KEY,
    sum_by_channel_day,
)
from spendtrace.operators.cohorts import (
    AGE_COLUMN,
    COHORT_KEY,
    build_cohort_mart,
    assign_cohorts,
)
from spendtrace.operators.customers import ORDER_SEQUENCE_COLUMNS, first_orders
from spendtrace.session import run_concurrently
from spendtrace.storage.batch_table import SIGN, INITIAL_BATCH, BatchTable
from spendtrace.storage.buckets import CLUSTER
from spendtrace.storage.scratch import temporary_tables

FIRST_ORDER_SCHEMA = f"customer_id string, order_date date, order_id string, channel string, revenue {AMOUNT_TYPE}"
_CHANNEL_SCHEMA = f"""
    channel_day_id string, date_day date, channel string, spend {AMOUNT_TOTAL_TYPE}, impressions bigint,
    clicks bigint, platform_conversions {AMOUNT_TOTAL_TYPE}, platform_conversion_value {AMOUNT_TOTAL_TYPE},
    orders bigint, revenue {AMOUNT_TOTAL_TYPE}, new_customers bigint,
    new_customer_revenue {AMOUNT_TOTAL_TYPE}, ctr double, cpc double, platform_roas double,
    attributed_roas double, cac double, ad_rows bigint, undated_ads boolean
"""
_BLENDED_SCHEMA = f"""
    date_day date, total_spend {AMOUNT_TOTAL_TYPE}, total_revenue {AMOUNT_TOTAL_TYPE}, total_orders bigint,
    new_customers bigint, paid_new_customers bigint, mer double, blended_cac double
"""
_CUSTOMER_SCHEMA = f"""
    {FIRST_ORDER_SCHEMA},
    months array<struct<period: date, orders: bigint, priced: bigint, revenue: {AMOUNT_TOTAL_TYPE}>>
"""
_COHORT_SCHEMA = f"""
    cohort_key string, cohort_month date, acquisition_channel string, {AGE_COLUMN} int,
    cohort_size bigint, active_customers bigint, revenue {AMOUNT_TOTAL_TYPE},
    cumulative_revenue {AMOUNT_TOTAL_TYPE}, retention_rate double, cumulative_ltv_per_customer double,
    orders bigint, priced bigint
"""
# `priced` counts orders with non-null revenue, to distinguish an empty sum (null) from a sum of 0.
_MONTH_MEASURES = ("orders", "priced", "revenue")


class ChannelTables:
    """The stored channel and blended marts.

    Their size depends only on the date range, so each batch overwrites them in full.
    """

    def __init__(self, job: IncrementalJob):
        key = [*CHANNEL_DAY_KEY, "undated_ads"]
        self._channel = job.keyed_table("channel_daily", _CHANNEL_SCHEMA, key)
        self._blended = job.keyed_table("blended_daily", _BLENDED_SCHEMA, ["date_day"])

    def add(
        self, batch_id: int, ads: DataFrame, orders: DataFrame, acquisitions: DataFrame
    ) -> None:
        """Add ads, orders and first orders to the marts, subtracting rows with negative `SIGN`."""

        def compute_deltas(
            get_contributions: Callable[..., DataFrame], df: DataFrame
        ) -> DataFrame:
            if SIGN not in df.columns:
                return get_contributions(df)
            return to_signed_deltas(get_contributions(df, SIGN), ADDITIVE_COLUMNS)

        deltas = sum_by_channel_day(
            compute_deltas(channel_marts.ad_contributions, ads),
            compute_deltas(channel_marts.order_contributions, orders),
            compute_deltas(channel_marts.acquisition_contributions, acquisitions),
        )
        totals = sum_by_channel_day(self._channel.read(batch_id - 1), deltas).filter(
            "ad_rows > 0 OR orders > 0"
        )
        self._channel.replace(
            batch_id, channel_marts.build_channel_mart(totals, "ad_rows", "undated_ads")
        )
        self._blended.replace(
            batch_id, channel_marts.blended_daily(self._channel.read(batch_id))
        )

    def channel_daily(self) -> DataFrame:
        """Read the stored channel mart."""
        return self._channel.read().drop("ad_rows", "undated_ads")

    def blended_daily(self) -> DataFrame:
        """Read the stored blended mart."""
        return self._blended.read()


class IncrementalChannelMarts(IncrementalJob):
    """Maintains the channel and blended marts as ads are restated and orders change."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._ads = StoredCampaignDays(spark, self.folder)
        self._orders = StoredOrders(spark, self.folder)
        self._histories = CustomerHistories(self, self._orders)
        self._firsts = self.large_table(
            "first_orders", FIRST_ORDER_SCHEMA, ["customer_id"]
        )
        self.marts = ChannelTables(self)

    def initialise(
        self, current_campaign_days: DataFrame, current_orders: DataFrame
    ) -> None:
        """Store the initial ads and orders, and build the marts from them."""

        def initialise_orders() -> None:
            self._orders.initialise(current_orders)
            self._histories.initialise()
            self._firsts.replace(INITIAL_BATCH, first_orders(self._histories.read()))

        initialise_ads = partial(self._ads.initialise, current_campaign_days)
        run_concurrently(
            self.spark, {"ads": initialise_ads, "orders": initialise_orders}
        )
        self.marts.add(
            INITIAL_BATCH, self._ads.read(), self._orders.read(), self._firsts.read()
        )

    def prepare(
        self, pages: DataFrame, batches: DataFrame, order_changes: DataFrame
    ) -> Sequence[DataFrame]:
        return [
            *self._ads.prepare(pages, batches),
            *self._orders.prepare(order_changes),
        ]

    def apply(
        self, batch_id: int, ad_records: DataFrame, order_changes: DataFrame
    ) -> None:
        def update_orders() -> None:
            self._orders.apply(batch_id, order_changes)
            self._histories.follow(batch_id)
            changed_orders = self._orders.changes(batch_id)
            with temporary_tables(self.spark) as materialize_temp:
                previous_records = materialize_temp(
                    _read_affected_customers(self._firsts, self._orders, batch_id),
                    "affected",
                )
                candidates = _get_first_order_candidates(
                    previous_records, changed_orders, self._histories, batch_id
                )
                self._firsts.upsert(
                    batch_id, first_orders(candidates), withdrawn=previous_records
                )

        update_ads = partial(self._ads.apply, batch_id, ad_records)
        run_concurrently(self.spark, {"ads": update_ads, "orders": update_orders})
        changes = (
            table.changes(batch_id) for table in (self._ads, self._orders, self._firsts)
        )
        self.marts.add(batch_id, *changes)

    def read(self) -> DataFrame:
        return self.marts.channel_daily()


class IncrementalCohortMart(IncrementalJob):
    """Maintains the cohort mart as orders change.

    Stores one record per customer, with their first order and monthly totals. When the first order
    changes, that record is used to reassign the customer's entire history to the new cohort.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._orders = StoredOrders(spark, self.folder)
        self._histories = CustomerHistories(self, self._orders)
        self._customers = self.large_table(
            "customers", _CUSTOMER_SCHEMA, ["customer_id"]
        )
        self._mart = self.keyed_table(
            "cohort_ltv", _COHORT_SCHEMA, [*COHORT_KEY, AGE_COLUMN]
        )

    def initialise(self, current_orders: DataFrame) -> None:
        """Store the initial orders and build the mart from them."""
        self._orders.initialise(current_orders)
        self._histories.initialise()
        orders = self._histories.read()
        # An unsalted customer's orders are all in one bucket, so they are aggregated within it.
        unsalted_totals = _aggregate_monthly_totals(
            _to_monthly_contributions(orders.filter("slice = 0"), CLUSTER), CLUSTER
        )
        salted_totals = _aggregate_monthly_totals(
            _to_monthly_contributions(orders.filter("slice > 0"))
        )
        self._customers.replace(
            INITIAL_BATCH,
            _build_customer_records(orders, unsalted_totals, salted_totals),
        )
        self._add_to_mart(
            INITIAL_BATCH, self._customers.read().withColumn(SIGN, lit(1))
        )

    def prepare(self, order_changes: DataFrame) -> Sequence[DataFrame]:
        return self._orders.prepare(order_changes)

    def apply(self, batch_id: int, order_changes: DataFrame) -> None:
        self._orders.apply(batch_id, order_changes)
        self._histories.follow(batch_id)
        changed_orders = self._orders.changes(batch_id)
        deltas = to_signed_deltas(
            _to_monthly_contributions(changed_orders, SIGN), _MONTH_MEASURES
        )
        with temporary_tables(self.spark) as materialize_temp:
            previous_records = materialize_temp(
                _read_affected_customers(self._customers, self._orders, batch_id),
                "affected",
            )
            contributions = previous_records.select(
                "customer_id", inline("months")
            ).unionByName(deltas)
            candidates = _get_first_order_candidates(
                previous_records, changed_orders, self._histories, batch_id
            )
            updated_records = _build_customer_records(
                candidates, _aggregate_monthly_totals(contributions)
            )
            self._customers.upsert(
                batch_id, updated_records, withdrawn=previous_records
            )
        self._add_to_mart(batch_id, self._customers.changes(batch_id))

    def read(self) -> DataFrame:
        return self._mart.read().drop("orders", "priced")

    def _add_to_mart(self, batch_id: int, customer_changes: DataFrame) -> None:
        customer_months = customer_changes.withColumn(
            "month", explode("months")
        ).selectExpr(
            "order_date AS first_order_date",
            "channel AS acquisition_channel",
            "month.period AS order_date",
            "int(customer_id IS NOT NULL) AS active_customers",
            *(f"month.{measure}" for measure in _MONTH_MEASURES),
            SIGN,
        )
        measures = ("active_customers", *_MONTH_MEASURES)
        cohort_activity = (
            union_all(
                [
                    self._mart.read(batch_id - 1),
                    to_signed_deltas(assign_cohorts(customer_months), measures),
                ]
            )
            .groupBy(*COHORT_KEY, AGE_COLUMN)
            .agg(*null_safe_sums(*measures))
            .filter("orders > 0")
            .withColumn("revenue", expr("if(priced > 0, revenue, NULL)"))
        )
        self._mart.replace(
            batch_id, build_cohort_mart(cohort_activity, "orders", "priced")
        )


def _read_affected_customers(
    customers: BatchTable, orders: StoredOrders, batch_id: int
) -> DataFrame:
    """Read the pre-batch rows of the customers whose orders changed in this batch."""
    return customers.lookup(
        orders.changes(batch_id).select("customer_id"), batch_id - 1
    )


def _get_first_order_candidates(
    previous_first_orders: DataFrame,
    changes: DataFrame,
    histories: CustomerHistories,
    batch_id: int,
) -> DataFrame:
    """Return the candidates for each affected customer's first order after this batch."""
    retracted_ids = changes.filter(f"{SIGN} < 0").select("order_id")
    candidates = [
        previous_first_orders.join(retracted_ids, "order_id", "left_anti"),
        changes.filter(f"{SIGN} > 0"),
        histories.of_customers(
            previous_first_orders.join(retracted_ids, "order_id", "left_semi"), batch_id
        ),
    ]
    return union_all(
        df.selectExpr("customer_id", *ORDER_SEQUENCE_COLUMNS) for df in candidates
    )


def _to_monthly_contributions(
    orders: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Map each order to its contribution to the customer's monthly totals."""
    measures = ("1 AS orders", "int(revenue IS NOT NULL) AS priced", "revenue")
    return orders.selectExpr(
        "customer_id",
        "trunc(order_date, 'month') AS period",
        *measures,
        *passthrough_columns,
    )


def _aggregate_monthly_totals(
    contributions: DataFrame, *extra_group_keys: str
) -> DataFrame:
    """Aggregate contributions into one `month` struct per customer and month with orders."""
    month_struct = struct("period", *null_safe_sums(*_MONTH_MEASURES))
    totals = contributions.groupBy(*extra_group_keys, "customer_id", "period").agg(
        month_struct.alias("month")
    )
    return totals.filter("month.orders > 0").select("customer_id", "month")


def _build_customer_records(
    first_order_candidates: DataFrame, *monthly_totals: DataFrame
) -> DataFrame:
    # Monthly total rows have null order columns, which sort last, so none becomes a first order.
    combined = union_all([first_order_candidates, *monthly_totals])
    return first_orders(combined, months="collect_list(month)")

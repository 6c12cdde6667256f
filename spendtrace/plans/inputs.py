"""Shared query inputs: staged and deduplicated tables, and materialized marts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spendtrace.operators import staging, versions
from spendtrace.operators.channel_marts import (
    blended_daily,
    channel_daily,
    spend_and_sales,
)
from spendtrace.operators.cohorts import cohort_ltv
from spendtrace.operators.creatives import stage_creatives
from spendtrace.operators.journeys import journey_touches
from spendtrace.sources.tables import LOADED_AT, read_table
from spendtrace.storage.warehouse import ANALYTICS, Warehouse, scratch_warehouse


@dataclass(frozen=True)
class Inputs:
    """Reader for a data directory. Nothing is persisted: each method plans a new lazy read."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def ads(self, *extra_columns: str) -> DataFrame:
        """Return all staged ad rows from both platforms."""
        raw_tables = self.table("meta_ads_daily"), self.table("google_ads_daily")
        return staging.stage_ads(*raw_tables, *extra_columns)

    def orders(self, *extra_columns: str) -> DataFrame:
        """Return all staged order rows."""
        return staging.stage_orders(self.table("shop_orders"), *extra_columns)

    def sessions(self) -> DataFrame:
        """Return all staged session rows."""
        return staging.with_channel(self.table("web_sessions"))

    def creative_days(self) -> DataFrame:
        """Return staged daily metrics for ad creatives."""
        return stage_creatives(self.table("ad_creatives_daily"))

    def current_campaign_days(self) -> DataFrame:
        """Return the latest version of each campaign-day."""
        return versions.current_campaign_days(
            self.ads(LOADED_AT).drop("campaign_day_id")
        )

    def current_orders(self) -> DataFrame:
        """Return the latest version of each order."""
        return versions.current_orders(self.orders(LOADED_AT))

    def channel_days(self) -> DataFrame:
        """Compute the channel mart."""
        return channel_daily(self.ads(), self.orders())

    def spend_and_sales(self) -> DataFrame:
        """Compute the channel mart's totals, without the new-customer metrics."""
        return spend_and_sales(self.ads(), self.orders())

    def touches(self) -> DataFrame:
        """Return the sessions of identified visitors, grouped into journeys."""
        return journey_touches(self.sessions())


class StoredMarts:
    """Builds a mart from a data directory, overwrites its table, and returns the stored rows."""

    def __init__(
        self, spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
    ):
        self.inputs = Inputs(spark, data_dir)
        self.warehouse = warehouse or scratch_warehouse(spark)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named analytics table with `df` and return the stored rows."""
        return self.warehouse.replace(ANALYTICS, name, df)

    def channel_daily(self) -> DataFrame:
        """Materialize the channel mart."""
        return self.store("channel_daily", self.inputs.channel_days())

    def blended_daily(self) -> DataFrame:
        """Materialize the blended mart."""
        return self.store("blended_daily", blended_daily(self.inputs.channel_days()))

    def cohort_ltv(self) -> DataFrame:
        """Materialize the cohort mart."""
        return self.store("cohort_ltv", cohort_ltv(self.inputs.orders()))

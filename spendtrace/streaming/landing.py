"""Ingest API responses and export files as they land, quarantining bad input instead of failing."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendtrace.functions.amounts import overflow_safe_sums
from spendtrace.functions.columns import exprs
from spendtrace.functions.frames import union_all
from spendtrace.incremental.job import IncrementalJob
from spendtrace.incremental.versioned import LANDED_AD_SCHEMA, stage_landed_ads
from spendtrace.operators.staging import AD_MEASURES, CAMPAIGN_DAY_KEY
from spendtrace.operators.versions import latest
from spendtrace.session import run_concurrently
from spendtrace.sources.landed import (
    LANDING_ORDER,
    REJECTS_SCHEMA,
    get_accepted_records,
    get_rejected_records,
)
from spendtrace.sources.order_exports import parse_order_exports
from spendtrace.sources.tables import SCHEMAS, with_loaded_at
from spendtrace.storage.scratch import cached


class AdLanding(IncrementalJob):
    """Maintain the latest record per campaign-day from landed Meta pages and Google batches."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = f"{LANDED_AD_SCHEMA}, pulls bigint"
        self._current = self.large_table("campaign_days", schema, CAMPAIGN_DAY_KEY)
        self.quarantine = self.append_table("quarantine", REJECTS_SCHEMA)

    def prepare(
        self, meta_pages: DataFrame, google_batches: DataFrame
    ) -> Sequence[DataFrame]:
        return [stage_landed_ads(meta_pages, google_batches)]

    def apply(self, batch: int, records: DataFrame) -> None:
        keep_latest = partial(
            latest, key=CAMPAIGN_DAY_KEY, precedence=LANDING_ORDER, pulls="sum(pulls)"
        )
        self.quarantine.append(batch, get_rejected_records(records))
        self._current.merge(
            batch,
            get_accepted_records(records).withColumn("pulls", lit(1)),
            keep_latest,
        )

    def read(self) -> DataFrame:
        output_columns = (
            *CAMPAIGN_DAY_KEY,
            "campaign_name",
            *AD_MEASURES,
            "landed_at AS fetched_at",
            "pulls",
        )
        return self._current.read().selectExpr(*output_columns)


class OrderExportLanding(IncrementalJob):
    """Ingest raw orders from landed export files and record per-file statistics in a ledger."""

    _LEDGER = """
        file_id bigint, status string, loaded_records bigint, rejected_records bigint,
        revenue double, first_day date, last_day date
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.orders = self.append_table(
            "orders", f"file_id bigint, {SCHEMAS['shop_orders']}"
        )
        self.quarantine = self.append_table("quarantine", REJECTS_SCHEMA)
        self._ledger = self.append_table("ledger", self._LEDGER)

    def apply(self, batch: int, files: DataFrame) -> None:
        with cached(parse_order_exports(files)) as records:
            file_records = records.withColumnRenamed("landing_id", "file_id")
            valid_orders = with_loaded_at(
                get_accepted_records(file_records), datetime.now(UTC)
            )
            writes = {
                "orders": partial(self.orders.append, batch, valid_orders),
                "quarantine": partial(
                    self.quarantine.append, batch, get_rejected_records(records)
                ),
            }
            run_concurrently(self.spark, writes)
            self._ledger.append(batch, _build_ledger_entries(files, file_records))

    def read(self) -> DataFrame:
        return self._ledger.read()


def _build_ledger_entries(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return one ledger row per file, including header-only files."""
    agg_exprs = exprs(
        status="if(min(record_number) = 0, 'rejected', 'loaded')",
        loaded_records="count_if(record_number > 0 AND reason IS NULL)",
        rejected_records="count_if(record_number > 0 AND reason IS NOT NULL)",
        first_day="min(date(order_date)) FILTER (WHERE reason IS NULL)",
        last_day="max(date(order_date)) FILTER (WHERE reason IS NULL)",
    )
    revenue = overflow_safe_sums(revenue="if(reason IS NULL, revenue, 0)")
    return (
        union_all([files.select("file_id"), records])
        .groupBy("file_id")
        .agg(*agg_exprs, *revenue)
    )

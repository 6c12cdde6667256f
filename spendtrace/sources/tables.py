"""Input tables and their explicit schemas. Schema inference is never used."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

LOADED_AT = "_loaded_at"

# The columns, in order, that each extract produces and each raw table stores.
RAW_META_ADS = """
    date_start string, campaign_id string, campaign_name string, spend double,
    impressions bigint, clicks bigint, purchases double, purchase_value double
"""
RAW_GOOGLE_ADS = """
    segments_date string, campaign_id string, campaign_name string, cost_micros bigint,
    impressions bigint, clicks bigint, conversions double, conversions_value double
"""
RAW_ORDERS = """
    order_id string, customer_id string, order_date string, revenue double, utm_source string
"""

SCHEMAS = {
    "meta_ads_daily": f"{RAW_META_ADS}, {LOADED_AT} timestamp",
    "google_ads_daily": f"{RAW_GOOGLE_ADS}, {LOADED_AT} timestamp",
    "shop_orders": f"{RAW_ORDERS}, {LOADED_AT} timestamp",
    "meta_insight_pages": "page_id bigint, fetched_at timestamp, http_status int, body string",
    "google_ads_batches": """
        batch_id bigint, fetched_at timestamp,
        results array<struct<
            segments: struct<date: string>,
            campaign: struct<id: string, name: string>,
            metrics: struct<
                cost_micros: string, impressions: string, clicks: string,
                conversions: string, conversions_value: string>>>
    """,
    "order_export_files": "file_id bigint, file_name string, exported_at timestamp, content string",
    "order_changes": f"change_id bigint, changed_at timestamp, change_type string, {RAW_ORDERS}",
    "web_sessions": """
        session_id bigint, visitor_id bigint, customer_id string, started_at timestamp,
        utm_source string, utm_campaign string, order_id string, received_at timestamp
    """,
    "ad_creatives_daily": """
        creative_id string, platform string, campaign_id string, report_date date, spend double,
        impressions bigint, clicks bigint, conversions double, conversion_value double
    """,
    "holdout_members": """
        member_id bigint, platform string, start_date date, end_date date, held_out boolean,
        customer_id string
    """,
    "link_clicks": "click_id bigint, clicked_at timestamp, utm_source string, utm_campaign string",
    "source_reviews": "review_id bigint, reviewed_at timestamp, utm_source string, channel string",
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, missing: Iterable[str]):
        self.missing = sorted(missing)
        super().__init__(f"Required columns not found: {', '.join(self.missing)}")


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or folder under `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def with_loaded_at(df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add the load timestamp column."""
    return df.withColumn(LOADED_AT, lit(loaded_at))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the schema's columns in order. Raise MissingColumnsError if any is absent."""
    fields = StructType.fromDDL(schema)
    missing = [name for name in fields.names if name not in df.columns]
    if missing:
        raise MissingColumnsError(missing)
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()})" for f in fields)
    )

"""Staging: standardize raw column names and types without dropping, merging or repairing rows.

Each staging function accepts extra raw columns to pass through, such as the load timestamp.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendtrace.functions.amounts import micros_to_amount, to_amount
from spendtrace.functions.channels import (
    CHANNEL_SOURCES,
    ChannelSources,
    clean_source,
    source_to_channel,
)
from spendtrace.functions.columns import grain_key_sql
from spendtrace.functions.dates import parse_iso_date_sql

CAMPAIGN_KEY = ("channel", "campaign_id")
CAMPAIGN_DAY_KEY = ("date_day", *CAMPAIGN_KEY)
AD_MEASURES = (
    "spend",
    "impressions",
    "clicks",
    "platform_conversions",
    "platform_conversion_value",
)
AD_COLUMNS = ("campaign_day_id", *CAMPAIGN_DAY_KEY, "campaign_name", *AD_MEASURES)
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "revenue",
    "utm_source",
    "channel",
)

# SQL expressions for derived columns. All other columns keep their raw names and values.
META_COLUMN_EXPRS = {
    "date_day": parse_iso_date_sql("date_start"),
    "channel": "'meta'",
    "spend": to_amount("spend"),
    "platform_conversions": to_amount("purchases"),
    "platform_conversion_value": to_amount("purchase_value"),
}
GOOGLE_COLUMN_EXPRS = {
    "date_day": parse_iso_date_sql("segments_date"),
    "channel": "'google'",
    "spend": micros_to_amount("cost_micros"),
    "platform_conversions": to_amount("conversions"),
    "platform_conversion_value": to_amount("conversions_value"),
}
AD_KEY_EXPRS = {"campaign_day_id": grain_key_sql("date_day", "campaign_id")}
ORDER_COLUMN_EXPRS = {
    "order_date": parse_iso_date_sql("order_date"),
    "revenue": to_amount("revenue"),
}


def stage_meta_ads(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Map raw Meta rows to the common ad schema."""
    return _apply_column_steps(raw, META_COLUMN_EXPRS, AD_KEY_EXPRS).selectExpr(
        *AD_COLUMNS, *extra_columns
    )


def stage_google_ads(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Map raw Google rows to the common ad schema, converting cost from micros to currency."""
    return _apply_column_steps(raw, GOOGLE_COLUMN_EXPRS, AD_KEY_EXPRS).selectExpr(
        *AD_COLUMNS, *extra_columns
    )


def stage_ads(
    raw_meta: DataFrame, raw_google: DataFrame, *extra_columns: str
) -> DataFrame:
    """Stage and union the Meta and Google ad rows.

    `campaign_day_id` excludes the channel, so it is a key only within one platform.
    """
    return stage_meta_ads(raw_meta, *extra_columns).unionByName(
        stage_google_ads(raw_google, *extra_columns)
    )


def stage_orders(
    raw: DataFrame,
    *extra_columns: str,
    channel_sources: ChannelSources = CHANNEL_SOURCES
) -> DataFrame:
    """Cast raw order columns, normalize the traffic source and map it to a channel."""
    typed = _apply_column_steps(raw, ORDER_COLUMN_EXPRS)
    return with_channel(typed, channel_sources).selectExpr(
        *ORDER_COLUMNS, *extra_columns
    )


def with_channel(
    df: DataFrame, channel_sources: ChannelSources = CHANNEL_SOURCES
) -> DataFrame:
    """Normalize `utm_source` and add its `channel` to rows such as orders or web sessions."""
    return _apply_column_steps(df, *channel_mapping_steps(channel_sources))


def channel_mapping_steps(
    channel_sources: ChannelSources = CHANNEL_SOURCES,
) -> list[dict[str, str]]:
    """Return the SQL steps that normalize `utm_source` and then map it to `channel`."""
    return [
        {"utm_source": clean_source("utm_source")},
        {"channel": source_to_channel("utm_source", channel_sources)},
    ]


def _apply_column_steps(df: DataFrame, *steps: Mapping[str, str]) -> DataFrame:
    for step in steps:
        df = df.withColumns({name: expr(sql) for name, sql in step.items()})
    return df

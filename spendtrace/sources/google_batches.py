"""Parse landed Google Ads API result batches into campaign-day records."""

from pyspark.sql import DataFrame

from spendtrace.functions.amounts import parse_integer, parse_number
from spendtrace.functions.frames import block_filter_pushdown
from spendtrace.sources.landed import (
    LANDING_COLUMNS,
    ad_rejection_reason,
    explode_records,
    zero_if_absent,
)

_METRIC_PARSERS = {
    "cost_micros": parse_integer,
    "impressions": parse_integer,
    "clicks": parse_integer,
    "conversions": parse_number,
    "conversions_value": parse_number,
}


def parse_google_batches(batches: DataFrame) -> DataFrame:
    """Parse each element of a batch's `results` into a record; see `spendtrace.sources.landed`."""
    payloads_df = batches.selectExpr("*", "true AS readable", "results AS records")
    raw_df = explode_records(
        payloads_df, "google", "batch_id", "fetched_at"
    ).selectExpr(
        *LANDING_COLUMNS,
        "record.segments.date AS segments_date",
        "record.campaign.id AS campaign_id",
        "record.campaign.name AS campaign_name",
        "record.metrics.*",
    )
    parsed_df = raw_df.withColumns(
        {
            metric: parse(zero_if_absent(metric))
            for metric, parse in _METRIC_PARSERS.items()
        }
    )
    reason = ad_rejection_reason("segments_date", *_METRIC_PARSERS)
    return block_filter_pushdown(parsed_df.withColumn("reason", reason))

"""Date-range backfills of the stored ad table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendtrace.functions.amounts import AMOUNT_TYPE
from spendtrace.incremental.versioned import stage_landed_ads
from spendtrace.operators.staging import CAMPAIGN_DAY_KEY
from spendtrace.operators.versions import latest
from spendtrace.sources.landed import LANDING_ORDER, get_accepted_records
from spendtrace.sources.window import ReportingWindow
from spendtrace.storage.dated_table import DatedTable

_SCHEMA = f"""
    campaign_day_id string, date_day date, channel string, campaign_id string,
    campaign_name string, spend {AMOUNT_TYPE}, impressions bigint, clicks bigint,
    platform_conversions {AMOUNT_TYPE}, platform_conversion_value {AMOUNT_TYPE}, backfilled boolean
"""


def get_ad_table(spark: SparkSession, folder: str) -> DatedTable:
    """Return the staged ad table stored in `folder`."""
    return DatedTable(spark, folder, _SCHEMA, day="date_day")


def overwrite_ads(table: DatedTable, ads: DataFrame) -> None:
    """Overwrite the entire table with staged ad rows."""
    table.replace(ads.withColumn("backfilled", lit(False)))


def backfill_window(
    table: DatedTable, pages: DataFrame, batches: DataFrame, window: ReportingWindow
) -> None:
    """Overwrite the window's date range with the latest landed record for each campaign-day."""
    records = get_accepted_records(stage_landed_ads(pages, batches)).filter(
        window.covers("date_day")
    )
    latest_records = latest(records, CAMPAIGN_DAY_KEY, LANDING_ORDER)
    table.replace_days(
        window.start, window.end, latest_records.withColumn("backfilled", lit(True))
    )

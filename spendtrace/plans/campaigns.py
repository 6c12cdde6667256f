"""Campaign and creative marts, monitors, and budget planning."""

from pyspark.sql import DataFrame, SparkSession

from spendtrace.estimation import response
from spendtrace.functions.amounts import cast_decimals_to_double
from spendtrace.operators import campaigns, creatives
from spendtrace.plans.inputs import Inputs, StoredMarts
from spendtrace.sources.landed import get_accepted_records
from spendtrace.sources.meta_pages import parse_meta_pages
from spendtrace.storage.warehouse import Warehouse


def campaign_monthly(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize monthly spend, platform-reported metrics and efficiency per campaign."""
    marts = StoredMarts(spark, data_dir, warehouse)
    monthly_df = campaigns.campaign_monthly(marts.inputs.current_campaign_days())
    return cast_decimals_to_double(marts.store("campaign_monthly", monthly_df))


def top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's monthly top and bottom ten campaigns by reported value minus spend."""
    return cast_decimals_to_double(
        campaigns.top_campaigns(Inputs(spark, data_dir).current_campaign_days())
    )


def campaign_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's name history with effective date ranges."""
    return campaigns.name_history(Inputs(spark, data_dir).current_campaign_days())


def campaign_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each campaign's date range, which indicate missing extracts or pauses."""
    return campaigns.find_date_gaps(Inputs(spark, data_dir).ads())


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaign-days whose spend spikes or drops relative to the campaign's recent median."""
    return cast_decimals_to_double(
        campaigns.spend_anomalies(Inputs(spark, data_dir).current_campaign_days())
    )


def meta_action_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return action count, value and cost per Meta campaign and action type."""
    pages = Inputs(spark, data_dir).table("meta_insight_pages")
    return cast_decimals_to_double(
        campaigns.action_costs(
            get_accepted_records(parse_meta_pages(pages, keep_actions=True))
        )
    )


def creative_performance(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize each ad creative's performance relative to its campaign."""
    marts = StoredMarts(spark, data_dir, warehouse)
    performance_df = creatives.creative_performance(marts.inputs.creative_days())
    return cast_decimals_to_double(marts.store("creative_performance", performance_df))


def creative_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the decline in click-through rate and ROAS by creative age."""
    return cast_decimals_to_double(
        creatives.creative_fatigue(Inputs(spark, data_dir).creative_days())
    )


def campaign_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power curve of platform-reported value against daily spend for each campaign."""
    return response.fit_response_curves(Inputs(spark, data_dir).current_campaign_days())


def budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate the existing daily budget across campaigns to maximize expected reported value."""
    return response.allocate_budget(campaign_response_curves(spark, data_dir))

"""Reconciliation of the same data across sources and loads, to assess their reliability."""

from pyspark.sql import DataFrame

from spendtrace.functions.amounts import safe_divide, null_safe_sums
from spendtrace.functions.columns import exprs
from spendtrace.functions.dates import month_start, utc_date
from spendtrace.functions.frames import union_all
from spendtrace.operators.staging import (
    AD_MEASURES,
    CAMPAIGN_KEY,
    CAMPAIGN_DAY_KEY,
    stage_orders,
)
from spendtrace.operators.versions import AD_PRECEDENCE, latest
from spendtrace.sources.landed import LANDING_ORDER
from spendtrace.sources.tables import LOADED_AT

_COMPARED_ORDER_COLUMNS = ("customer_id", "order_date", "revenue", "channel")


def export_discrepancies(
    export_records: DataFrame, current_orders: DataFrame
) -> DataFrame:
    """Return orders whose latest exported record was never loaded or differs from the loaded one.

    Expects accepted export records. Exports cover only some customers, so loaded orders that are
    absent from the exports are not reported.
    """
    staged = stage_orders(export_records.filter("order_id IS NOT NULL"), *LANDING_ORDER)
    exported = latest(staged.drop("utm_source"), ["order_id"], LANDING_ORDER).alias(
        "exported"
    )
    diff_exprs = ", ".join(
        f"if(exported.{name} <=> loaded.{name}, NULL, '{name}')"
        for name in _COMPARED_ORDER_COLUMNS
    )
    compared = exported.join(
        current_orders.alias("loaded"), "order_id", "left"
    ).selectExpr(
        "order_id",
        "landing_id AS file_id",
        "if(versions IS NULL, 'not_loaded', 'differs') AS finding",
        f"if(versions IS NULL, NULL, concat_ws(',', {diff_exprs})) AS differing_columns",
        "exported.revenue AS exported_revenue",
        "loaded.revenue AS loaded_revenue",
    )
    return compared.filter("differing_columns IS DISTINCT FROM ''")


def creative_coverage(campaign_days: DataFrame, creative_days: DataFrame) -> DataFrame:
    """Reconcile creative spend with campaign spend for each campaign-month with creative data."""
    sources = [
        campaign_days.selectExpr(*CAMPAIGN_DAY_KEY, "spend AS campaign_spend"),
        creative_days.selectExpr(
            "report_date AS date_day",
            "platform AS channel",
            "campaign_id",
            "1 AS creative_rows",
            "spend AS creative_spend",
        ),
    ]
    return (
        union_all(sources)
        .groupBy(month_start("date_day").alias("month"), *CAMPAIGN_KEY)
        .agg(*null_safe_sums("creative_rows", "campaign_spend", "creative_spend"))
        .filter("creative_rows > 0")
        .selectExpr("*", "campaign_spend - creative_spend AS unexplained_spend")
        .withColumn("coverage", safe_divide("creative_spend", "campaign_spend"))
    )


def conversion_restatements(ad_versions: DataFrame) -> DataFrame:
    """Measure restatement lag and the changes in spend and platform-reported conversion value.

    A campaign-day is restated if a later load changes any measure. It settles on the last such
    load, or on its first load if it never changes. Reloads with unchanged values are ignored.
    `settled_share` is the cumulative share of a platform's campaign-days that are final within
    `settled_after_days`, which indicates the lookback window needed for reloads.
    """
    measures_struct = (
        f"struct({', '.join(name for name in AD_PRECEDENCE if name in AD_MEASURES)})"
    )
    previous_measures = f"lag(figures) OVER (PARTITION BY {', '.join(CAMPAIGN_DAY_KEY)} ORDER BY {LOADED_AT})"
    restatement_aggs = null_safe_sums(
        campaign_days="1",
        restated_days="int(statements > 1)",
        first_spend="opening.spend",
        final_spend="final.spend",
        first_claimed_value="opening.platform_conversion_value",
        final_claimed_value="final.platform_conversion_value",
    )
    settled_share = safe_divide(
        "sum(campaign_days) OVER (PARTITION BY channel ORDER BY settled_after_days)",
        "sum(campaign_days) OVER (PARTITION BY channel)",
    )
    return (
        ad_versions.filter("date_day IS NOT NULL AND campaign_id IS NOT NULL")
        .groupBy(*CAMPAIGN_DAY_KEY, LOADED_AT)
        .agg(*exprs(figures=f"max({measures_struct})"))
        .selectExpr("*", f"{previous_measures} AS previous")
        .filter("figures IS DISTINCT FROM previous")
        .groupBy(*CAMPAIGN_DAY_KEY)
        .agg(
            utc_date(f"max({LOADED_AT})").alias("settled_on"),
            *exprs(
                statements="count(*)",
                opening=f"min_by(figures, {LOADED_AT})",
                final=f"max_by(figures, {LOADED_AT})",
            ),
        )
        .groupBy(*exprs("channel", settled_after_days="datediff(settled_on, date_day)"))
        .agg(*restatement_aggs)
        .withColumn("settled_share", settled_share)
    )

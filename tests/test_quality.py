"""Tests that each data quality check passes on the example data and detects its target defect."""

import pytest
from pyspark.sql.functions import expr

from spendtrace.operators import quality, staging
from spendtrace.operators.channel_marts import channel_daily
from spendtrace.operators.cohorts import cohort_ltv
from spendtrace.plans.quality import quality_suite
from tests.example import META_ROWS, ORDER_ROWS, replace_value, build_raw_tables
from tests.support import assert_rows_equal, table


def build_example_models(spark, **overrides):
    meta_df, google_df, orders_df = (
        table(spark, *entry) for entry in build_raw_tables(**overrides).items()
    )
    staged_orders_df = staging.stage_orders(orders_df)
    return {
        "stage_meta_ads": staging.stage_meta_ads(meta_df),
        "stage_orders": staged_orders_df,
        "channel_daily": channel_daily(
            staging.stage_ads(meta_df, google_df), staged_orders_df
        ),
        "cohort_ltv": cohort_ltv(staged_orders_df),
    }


def failures(model_name, models):
    models = {**models, **quality.order_totals(models["stage_orders"])}
    failed_checks = (
        quality.check_model(model_name, models).filter("NOT passed").collect()
    )
    return {(row.check_name, row.column_name): row.failures for row in failed_checks}


def test_all_22_checks_pass_on_clean_tables(spark, example_dir):
    assert [row.passed for row in quality_suite(spark, example_dir).collect()] == [
        True
    ] * 22


def test_duplicate_campaign_day_counts_as_one_failure(spark):
    models = build_example_models(spark, meta=[*META_ROWS, META_ROWS[0], META_ROWS[0]])
    assert failures("stage_meta_ads", models) == {("unique", "campaign_day_id"): 1}
    duplicates_df = quality.find_duplicate_values(
        models["stage_meta_ads"], "campaign_day_id"
    )
    assert_rows_equal(duplicates_df, [("2026-01-30|m1", 3)])


def test_null_keys_fail_not_null_check_but_pass_unique_check(spark):
    models = build_example_models(
        spark, meta=replace_value(replace_value(META_ROWS, 0, 1, None), 1, 1, None)
    )
    assert failures("stage_meta_ads", models) == {("not_null", "campaign_day_id"): 2}


def test_unknown_channel_fails_accepted_values_check(spark):
    models = build_example_models(spark)
    orders_df = models["stage_orders"].replace(
        {"meta": "radio", "email": None}, subset="channel"
    )
    assert failures("stage_orders", {"stage_orders": orders_df}) == {
        ("accepted_values", "channel"): 1
    }


@pytest.mark.parametrize(
    ("row", "expected"), [(2, {("non_negative", "spend"): 1}), (1, {})]
)
def test_ad_credit_fails_only_if_daily_spend_is_negative(spark, row, expected):
    models = build_example_models(spark, meta=replace_value(META_ROWS, row, 3, -20.0))
    assert failures("channel_daily", models) == expected


@pytest.mark.parametrize(
    ("revenue", "outcome"),
    [
        ("if(channel = 'other', 0, revenue)", (380, 330, False)),
        ("if(channel = 'other', 50.01, revenue)", (380, 380.01, True)),
        ("double(NULL)", (380, None, True)),
    ],
)
def test_revenue_reconciliation_has_one_cent_tolerance(spark, revenue, outcome):
    models = build_example_models(spark)
    mart_df = models["channel_daily"].withColumn("revenue", expr(revenue))
    assert_rows_equal(
        quality.reconcile_revenue(models["stage_orders"], mart_df), [outcome]
    )


def test_missing_mart_revenue_fails_reconciliation(spark):
    models = build_example_models(spark)
    models["channel_daily"] = models["channel_daily"].filter("channel != 'other'")
    assert failures("channel_daily", models) == {("reconciles", "revenue"): 1}


def test_net_refund_month_fails_non_decreasing_ltv_check(spark):
    models = build_example_models(spark, orders=replace_value(ORDER_ROWS, 6, 3, -50.0))
    decreasing_df = quality.find_decreasing_ltv(models["cohort_ltv"])
    actual_df = decreasing_df.select(
        "cohort_key", "cumulative_ltv_per_customer", "previous_ltv"
    )
    assert_rows_equal(actual_df, [("2026-01-01|meta|3", 65, 90)])
    assert failures("cohort_ltv", models) == {
        ("non_decreasing", "cumulative_ltv_per_customer"): 1
    }

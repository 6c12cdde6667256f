"""Tests comparing the example shop's marts and reports with hand-calculated values."""

from datetime import date

from spendtrace.operators.channel_marts import channel_daily
from spendtrace.operators.cohorts import AGE_COLUMN, cohort_ltv
from spendtrace.plans import models
from spendtrace.plans.inputs import Inputs
from tests import example
from tests.support import assert_rows_equal, create_staged_orders_df

JAN = date(2026, 1, 1)
FEB = date(2026, 2, 1)
APR = date(2026, 4, 1)


def test_order_ids_break_ties_lexicographically_and_age_uses_calendar_months(
    spark, example_dir
):
    customer_orders_df = models.customer_orders(spark, example_dir).select(
        "order_id", "order_number", "acquisition_channel", "cohort_month", AGE_COLUMN
    )
    assert_rows_equal(
        customer_orders_df,
        [
            ("1", 1, "meta", JAN, 0),
            ("2", 1, "meta", JAN, 0),
            ("9", 2, "google", JAN, 0),
            ("10", 1, "google", JAN, 0),
            ("11", 2, "meta", JAN, 1),
            ("12", 1, "meta", FEB, 0),
            ("13", 2, "meta", JAN, 3),
            ("14", 2, "meta", FEB, 2),
            ("15", 1, "email", JAN, 0),
        ],
    )


def test_channel_mart_keeps_days_with_only_spend_or_only_orders(spark, example_dir):
    mart_df = models.channel_daily(spark, example_dir).drop("date_day", "channel")
    no_ads = (0, 0, 0, 0, 0)
    null_rates = (None, None, None, None)
    assert_rows_equal(
        mart_df,
        [
            ("2026-01-30|email", *no_ads, 2, 30, 1, 20, *null_rates, 0),
            (
                "2026-01-30|google",
                80,
                1000,
                40,
                2.5,
                200,
                1,
                40,
                1,
                40,
                0.04,
                2,
                2.5,
                0.5,
                80,
            ),
            (
                "2026-01-30|meta",
                120,
                12000,
                120,
                4,
                300,
                2,
                150,
                2,
                150,
                0.01,
                1,
                2.5,
                1.25,
                60,
            ),
            ("2026-01-31|meta", 50, 5000, 0, 0, 0, 0, 0, 0, 0, 0, None, 0, 0, None),
            ("2026-02-01|google", *no_ads, 0, 0, 0, 0, *null_rates, None),
            ("2026-02-01|meta", *no_ads, 1, 70, 1, 70, *null_rates, 0),
            ("2026-02-01|organic", *no_ads, 1, 30, 0, 0, *null_rates, None),
            ("2026-04-15|organic", *no_ads, 1, 10, 0, 0, *null_rates, None),
            ("2026-04-15|other", *no_ads, 1, 50, 0, 0, *null_rates, None),
        ],
    )


def test_blended_mart_divides_spend_by_all_new_customers(spark, example_dir):
    assert_rows_equal(
        models.blended_daily(spark, example_dir),
        [
            (date(2026, 1, 30), 200, 220, 5, 4, 3, 1.1, 50),
            (date(2026, 1, 31), 50, 0, 0, 0, 0, 0, None),
            (date(2026, 2, 1), 0, 100, 2, 1, 1, None, 0),
            (date(2026, 4, 15), 0, 60, 2, 0, 0, None, None),
        ],
    )


def test_cohort_mart_omits_months_without_orders(spark, example_dir):
    assert_rows_equal(
        models.cohort_ltv(spark, example_dir),
        [
            ("2026-01-01|email|0", JAN, "email", 0, 1, 1, 20, 20, 1, 20),
            ("2026-01-01|google|0", JAN, "google", 0, 1, 1, 50, 50, 1, 50),
            ("2026-01-01|meta|0", JAN, "meta", 0, 2, 2, 150, 150, 1, 75),
            ("2026-01-01|meta|1", JAN, "meta", 1, 2, 1, 30, 180, 0.5, 90),
            ("2026-01-01|meta|3", JAN, "meta", 3, 2, 1, 50, 230, 0.5, 115),
            ("2026-02-01|meta|0", FEB, "meta", 0, 1, 1, 70, 70, 1, 70),
            ("2026-02-01|meta|2", FEB, "meta", 2, 1, 1, 10, 80, 1, 80),
        ],
    )


def test_monthly_report_is_a_ratio_of_sums(spark, example_dir):
    expected = [(JAN, 250, 220, 0.88), (FEB, 0, 100, None), (APR, 0, 60, None)]
    assert_rows_equal(models.monthly_mer(spark, example_dir), expected, ordered=True)


def test_roas_report_includes_only_paid_channels(spark, example_dir):
    expected = [("google", 2.5, 0.5), ("meta", 300 / 170, 220 / 170)]
    assert_rows_equal(
        models.roas_comparison(spark, example_dir), expected, ordered=True
    )


def test_ltv_curve_can_decrease_when_cohort_is_inactive(spark, example_dir):
    meta_rows = [
        ("meta", 0, 220 / 3),
        ("meta", 1, 90),
        ("meta", 2, 80),
        ("meta", 3, 115),
    ]
    expected = [("email", 0, 20), ("google", 0, 50), *meta_rows]
    assert_rows_equal(models.ltv_curve(spark, example_dir), expected, ordered=True)


def test_null_revenue_is_zero_in_channel_mart_and_null_in_cohort_mart(
    spark, example_dir
):
    orders_df = create_staged_orders_df(
        spark, example.replace_value(example.ORDER_ROWS, 6, 3, None)
    )
    other_channel_df = channel_daily(
        Inputs(spark, example_dir).ads(), orders_df
    ).filter("channel = 'other'")
    third_month_df = cohort_ltv(orders_df).filter("months_since_first_order = 3")
    assert_rows_equal(other_channel_df.select("orders", "revenue"), [(1, 0)])
    assert_rows_equal(
        third_month_df.select("revenue", "cumulative_revenue"), [(None, 180)]
    )

"""Tests for order and customer reports, using synthetic rows and hand-calculated results."""

from datetime import date
from functools import partial

from spendtrace.plans import channels, customers, quality
from spendtrace.storage.warehouse import ANALYTICS, scratch_warehouse
from tests.support import ad, assert_rows_equal, parse_utc

JANUARY, FEBRUARY, MARCH = (date(2026, month, 1) for month in (1, 2, 3))
LOADED_AT = parse_utc("2026-05-01")


def orders(*rows):
    """Build numbered 2026 orders from (customer, MM-DD, revenue[, source="fb"]) tuples."""
    return [
        (
            str(order_id),
            customer_id,
            f"2026-{day}",
            revenue,
            *(source or ["fb"]),
            LOADED_AT,
        )
        for order_id, (customer_id, day, revenue, *source) in enumerate(rows, start=1)
    ]


def test_cac_payback_is_first_break_even_month_despite_later_refunds(answer):
    order_rows = orders(
        ("A", "01-05", 30.0),
        ("B", "01-31", 30.0),
        ("A", "03-01", 40.0),
        ("B", "04-01", -20.0),
        ("C", "01-09", 5.0, "google"),
    )
    ad_rows = [ad("2026-01-01", spend=100.0), ad("2026-02-01", spend=7.0)]
    assert_rows_equal(
        answer(customers.cac_payback, shop_orders=order_rows, meta_ads_daily=ad_rows),
        [
            (JANUARY, "meta", 100, 2, 50, 40, 0.8, 2),
            (JANUARY, "google", 0, 1, 0, 5, None, 0),
        ],
    )


def test_dense_ltv_forward_fills_inactive_months_through_last_order(answer):
    order_rows = orders(
        ("A", "01-31", 30.0), ("B", "01-02", 10.0), ("A", "03-01", None)
    )
    assert_rows_equal(
        answer(customers.cohort_ltv_dense, shop_orders=order_rows),
        [
            (JANUARY, "meta", 0, 2, 2, 40, 40, 1, 20),
            (JANUARY, "meta", 1, 2, 0, 0, 40, 0, 20),
            (JANUARY, "meta", 2, 2, 1, 0, 40, 0.5, 20),
        ],
    )


def test_weeks_start_on_monday_and_growth_requires_consecutive_weeks(answer):
    order_rows = orders(
        ("A", "01-11", 10),
        ("A", "01-12", 10),
        ("A", "01-18", 5, "email"),
        ("B", "01-26", 1),
    )
    rollup_df = answer(channels.channel_period_rollup, shop_orders=order_rows)
    weekly_df = rollup_df.filter("grain = 'week' AND channel = 'all'")
    assert_rows_equal(
        weekly_df.select(
            "period_start", "orders", "new_customers", "customers", "revenue_growth"
        ),
        [
            (date(2026, 1, 5), 1, 1, 1, None),
            (date(2026, 1, 12), 2, 0, 1, 0.5),
            (date(2026, 1, 26), 1, 1, 1, None),
        ],
    )


def test_customer_who_skips_a_month_lapses_then_reactivates(answer):
    order_rows = orders(
        ("A", "01-31", 5), ("A", "02-01", -5), ("B", "01-01", 5), ("B", "03-31", 5)
    )
    assert_rows_equal(
        answer(customers.customer_growth_accounting, shop_orders=order_rows),
        [
            (JANUARY, "meta", 2, 0, 0, 0, 2),
            (FEBRUARY, "meta", 0, 1, 0, 1, 1),
            (MARCH, "meta", 0, 0, 1, 1, 1),
        ],
    )


def test_second_order_survival_censors_recent_customers(answer):
    order_rows = orders(
        *[(customer_id, "01-01", 5.0) for customer_id in "ABCC"],
        ("A", "01-03", 5.0),
        ("B", "01-11", 5.0),
        ("C", "01-02", -5.0),
        ("recent", "01-09", 5.0),
    )
    assert_rows_equal(
        answer(customers.second_order_survival, shop_orders=order_rows),
        [("meta", 2, 4, 1, 0.75), ("meta", 10, 2, 1, 0.375)],
    )


def test_export_discrepancies_compare_only_latest_record_per_order(answer):
    lines = [
        "order_id,customer_id,order_date,revenue,utm_source",
        "1,A,1/2/2026,99,fb",
        "1,A,1/2/2026,5,Instagram",
        "2,,1/2/2026,6.5,fb",
        "9,Z,1/2/2026,7,fb",
    ]
    order_rows = orders(
        ("A", "01-02", 5.0), ("B", "01-02", 6.0), ("unexported", "01-02", 1.0)
    )
    exports = [(4, "a.csv", LOADED_AT, "\n".join(lines))]
    assert_rows_equal(
        answer(
            quality.export_discrepancies,
            shop_orders=order_rows,
            order_export_files=exports,
        ),
        [
            ("2", 4, "differs", "customer_id,revenue", 6.5, 6),
            ("9", 4, "not_loaded", None, 7, None),
        ],
    )


def test_holdout_lift_includes_start_and_end_date_sales_for_every_member(answer):
    meta_test = ("meta", JANUARY, date(2026, 1, 28))
    google_test = ("google", MARCH, MARCH)
    audience = [(False, "A"), (False, "A"), (False, None), (False, "never")]
    audience += [(True, "B"), (True, None)]
    members = [
        (member_id, *meta_test, *member) for member_id, member in enumerate(audience)
    ]
    members += [members[0], (9, *google_test, False, "A")]
    order_rows = orders(
        ("A", "01-01", 10.0),
        ("A", "01-28", 20.0),
        ("A", "01-29", 99.0),
        ("B", "01-05", 12.0, "email"),
        ("B", "01-06", -12.0),
    )
    orders_se = 4 * (4 / 3 / 4 + 0.5 / 2) ** 0.5
    revenue_se = 4 * (300 / 4 + 72 / 2) ** 0.5
    assert_rows_equal(
        answer(
            channels.holdout_lift, holdout_members=members, shop_orders=order_rows * 2
        ),
        [
            (*meta_test, 4, 4, 2, 1, 2, orders_se, 36, revenue_se),
            (*google_test, 1, 0, 0, 0, *[None] * 4),
        ],
    )


def test_latest_conclusive_review_remaps_only_unmapped_orders(spark, answer):
    labels = [
        (" Podcast", "email"),
        ("PODCAST", "meta"),
        ("podcast", "unsure"),
        ("fb", "email"),
    ]
    reviews = [(review_id, LOADED_AT, *label) for review_id, label in enumerate(labels)]
    order_rows = orders(("A", "01-05", 30.0), ("B", "01-06", 90.0, "podcast"))
    warehouse = scratch_warehouse(spark)
    remap_df = answer(
        partial(channels.channel_remap, warehouse=warehouse),
        shop_orders=order_rows,
        source_reviews=reviews,
        meta_ads_daily=[ad("2026-01-01", spend=60.0)],
    )
    assert_rows_equal(
        remap_df,
        [
            (JANUARY, "meta", 60, 1, 2, 30, 120, 1, 2, 60, 30, 0.5, 2),
            (JANUARY, "other", 0, 1, 0, 90, 0, 1, 0, 0, None, None, None),
        ],
    )
    verdicts_df = warehouse.read(ANALYTICS, "source_verdicts")
    assert_rows_equal(
        verdicts_df.select("utm_source", "verdict"), [("podcast", "meta")]
    )
    cohorts_df = warehouse.read(ANALYTICS, "cohort_ltv")
    assert_rows_equal(
        cohorts_df.select("cohort_key", "cohort_size"), [("2026-01-01|meta|0", 2)]
    )

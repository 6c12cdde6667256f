"""Boundary tests for journeys, attribution and refunds, using synthetic rows."""

from datetime import date, timedelta

from spendtrace.operators import attribution, journeys
from spendtrace.operators.checkouts import (
    CHECKOUT_KEY,
    match_checkouts,
    count_order_loads,
)
from spendtrace.operators.households import device_links
from spendtrace.operators.refunds import refund_adjusted_roas
from spendtrace.operators.staging import stage_orders, with_channel
from spendtrace.plans.inputs import Inputs
from spendtrace.sources.tables import LOADED_AT
from tests.support import assert_rows_equal, create_staged_orders_df, table, parse_utc

START = parse_utc("2025-07-01")
ONE_MICROSECOND = timedelta(microseconds=1)


def make_visit_row(
    offset=timedelta(), source="fb", order=None, visitor=1, customer="A"
):
    return visitor, customer, START + offset, source, None, order, START


def sessions(spark, *visits):
    rows = [(session_id, *fields) for session_id, fields in enumerate(visits)]
    return with_channel(table(spark, "web_sessions", rows))


def test_journey_ends_at_checkout_or_after_gap_over_thirty_days(spark):
    max_gap = timedelta(days=30)
    sessions_df = sessions(
        spark,
        make_visit_row(),
        make_visit_row(max_gap, "email"),
        make_visit_row(2 * max_gap + ONE_MICROSECOND, "google", order="1"),
        make_visit_row(2 * max_gap + ONE_MICROSECOND, "direct"),
    )
    journeys_df = journeys.visitor_journeys(
        journeys.journey_touches(sessions_df.union(sessions_df))
    )
    assert_rows_equal(
        journeys_df.select(
            "journey_number", "sessions", "first_channel", "last_channel", "order_id"
        ),
        [
            (1, 2, "meta", "email", None),
            (2, 1, "google", "google", "1"),
            (3, 1, "organic", "organic", None),
        ],
    )


def test_each_attribution_model_allocates_full_order_credit(spark):
    week = timedelta(days=7)
    visits = [
        make_visit_row(),
        make_visit_row(week, "email"),
        make_visit_row(week, "fb"),
        make_visit_row(2 * week, "google", order="1"),
    ]
    orders_df = create_staged_orders_df(
        spark, [("1", "A", None, 90.0, None), ("2", "B", None, None, None)]
    )
    touches_df = journeys.journey_touches(sessions(spark, *visits))
    shares = {
        "first": {"meta": 1},
        "last": {"google": 1},
        "linear": {"meta": 0.5, "email": 0.25, "google": 0.25},
        "position": {"meta": 0.5, "email": 0.1, "google": 0.4},
        "decay": {"meta": 3 / 9, "email": 2 / 9, "google": 4 / 9},
    }
    expected = [(model, "untracked", 1, 0) for model in shares] + [
        (model, channel, share, 90 * share)
        for model in shares
        for channel, share in shares[model].items()
    ]
    assert_rows_equal(
        attribution.multi_touch_attribution(orders_df, touches_df).filter("orders > 0"),
        expected,
    )


def test_last_paid_touch_uses_latest_paid_session_within_thirty_days(spark):
    sessions_df = sessions(
        spark,
        make_visit_row(),
        make_visit_row(timedelta(2), "google"),
        make_visit_row(timedelta(3), "email"),
    )
    session_id_by_day = {
        "06-30": None,
        "07-01": 0,
        "07-02": 0,
        "07-03": 1,
        "08-02": 1,
        "08-03": None,
    }
    orders_df = create_staged_orders_df(
        spark, [(day, "A", f"2025-{day}", 1.0, None) for day in session_id_by_day]
    )
    attributed_df = attribution.last_paid_touch(orders_df, sessions_df)
    assert_rows_equal(
        attributed_df.select("order_id", "session_id"), session_id_by_day.items()
    )


def test_device_links_excludes_devices_with_more_than_ten_customers(spark):
    visits = [
        make_visit_row(visitor=size, customer=f"{size}-{n}")
        for size in (10, 11)
        for n in range(size)
    ]
    assert_rows_equal(
        device_links(sessions(spark, *visits)),
        [(f"10-{n}", "10-0") for n in range(1, 10)],
    )


def test_checkout_match_window_includes_both_bounds(spark):
    match_window = timedelta(hours=72)
    delays = [
        -ONE_MICROSECOND,
        timedelta(),
        match_window,
        match_window,
        match_window + ONE_MICROSECOND,
    ]
    orders_df = table(
        spark, "shop_orders", [("1", "A", None, 1.0, None, START + d) for d in delays]
    )
    checkouts_df = sessions(
        spark,
        make_visit_row(order="1"),
        make_visit_row(2 * match_window, order="1"),
        make_visit_row(order="2"),
    )
    result_df = match_checkouts(
        checkouts_df.select(*CHECKOUT_KEY), count_order_loads(orders_df)
    )
    assert_rows_equal(
        result_df.select("session_id", "matched_rows", "first_loaded_at", "status"),
        [(0, 3, START, "matched"), (1, 0, None, "missing"), (2, 0, None, "missing")],
    )


def test_refund_is_attributed_to_original_order_when_matched(spark, example_dir):
    rows = [
        ("1", "A", "2026-01-30", 340.0, "fb", START),
        ("1-R", "A", "2026-02-10", -85.0, "direct", START),
        ("1-R", "A", "2026-02-10", -85.0, "direct", START),
        ("2-R", "B", "2026-02-11", -5.0, "email", START),
    ]
    orders_df = stage_orders(table(spark, "shop_orders", rows), LOADED_AT)
    assert_rows_equal(
        refund_adjusted_roas(Inputs(spark, example_dir).ads(), orders_df),
        [
            (date(2026, 1, 1), "meta", 170, 1, 1, 340, 85, 1, 2, 1.5),
            (date(2026, 1, 1), "google", 80, 0, 0, 0, 0, None, 0, 0),
            (date(2026, 2, 1), "google", 0, 0, 0, 0, 0, None, None, None),
            (date(2026, 2, 1), "email", 0, 0, 0, 0, 5, None, None, None),
        ],
    )

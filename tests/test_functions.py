"""Unit tests for column expressions."""

from datetime import date, datetime

import pytest

from spendtrace.functions import amounts, dates
from spendtrace.functions.actions import action_types, action_value
from spendtrace.functions.channels import clean_source, source_to_channel
from spendtrace.functions.columns import grain_key
from spendtrace.session import create_literal_df
from tests.support import evaluate_expression, parse_utc

ACTION_LIST_TYPE = "array<struct<action_type: string, value: string>>"


@pytest.fixture
def expect(hostile_session):
    def assert_cases(expression, data_type, cases):
        values, expected = zip(*cases, strict=True)
        assert evaluate_expression(
            hostile_session, expression, data_type, values
        ) == list(expected)

    return assert_cases


def test_to_amount_rounds_to_six_decimals_and_rejects_out_of_range_values(expect):
    valid = [
        (19.99, 19.99),
        (-0.1234564, -0.123456),
        (0.0000005, 0.000001),
        (1e12 - 1, 1e12 - 1),
    ]
    invalid = [None, float("nan"), float("inf"), 1e12, -1e12, 1e300]
    expect(
        amounts.to_amount("x"), "double", valid + [(value, None) for value in invalid]
    )


def test_micros_are_not_rounded_to_cents(expect):
    cases = [(1_234_567, 1.234567), (-1, -0.000001), (10**18, None), (None, None)]
    expect(amounts.micros_to_amount("x"), "bigint", cases)


def test_sums_are_exact_regardless_of_partitioning(spark):
    df = create_literal_df(
        spark, [(0.1,)] * 1000 + [(9e11,), (-9e11,)], "x double"
    ).repartition(7)
    total_df = df.selectExpr(f"{amounts.to_amount('x')} AS x").agg(
        *amounts.null_safe_sums("x")
    )
    assert total_df.first().x == 100


def test_overflow_safe_sums_handle_large_finite_values(spark):
    groups = {
        "huge": [1e30, 5.0],
        "twice": [9e27, 9e27],
        "cents": [0.1] * 30,
        "none": [None],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_literal_df(spark, rows, "name string, x double")
    totals = dict(df.groupBy("name").agg(*amounts.overflow_safe_sums(x="x")).collect())
    assert totals == {"huge": 1e30, "twice": 1.8e28, "cents": 3, "none": 0}


def test_parse_number_accepts_only_finite_numbers(expect):
    valid = [("12.5", 12.5), ("-3", -3), (" 1e2 ", 100), (".5", 0.5)]
    invalid = ["", "12,50", "NaN", "Infinity", "1e999", "7d", "0x10", None]
    expect(
        amounts.parse_number("x"), "string", valid + [(text, None) for text in invalid]
    )


def test_parse_integer_accepts_only_in_range_integers(expect):
    cases = [("42", 42), ("-7", -7), ("2.5", None), ("9" * 20, None), ("", None)]
    expect(amounts.parse_integer("x"), "string", cases)


def test_division_by_zero_or_null_is_null(expect):
    expect(amounts.safe_divide("1", "x"), "int", [(4, 0.25), (0, None), (None, None)])


def test_median_of_even_length_array_averages_middle_values(expect):
    cases = [([1, 2, 9], 2), ([1, 2, 5, 9], 3.5), ([4], 4), ([], None)]
    expect(amounts.median_of_sorted("x"), "array<int>", cases)


def test_parse_iso_date_requires_valid_date_in_exact_format(expect):
    invalid = [
        "2025-02-29",
        "2025-1-05",
        "2025-01-05 ",
        "2025-01-05\n",
        "2025-01-05T00",
        "NaT",
    ]
    cases = [("2024-02-29", date(2024, 2, 29)), (None, None)] + [
        (text, None) for text in invalid
    ]
    expect(dates.parse_iso_date("x"), "string", cases)


def test_parse_local_date_ignores_time_and_utc_offset(expect):
    valid = ["2025-03-09", "2025-03-09T23:15:00-06:00", "3/9/2025", "03/09/2025 7:30"]
    invalid = [
        "2/30/2025",
        "13/1/2025",
        "3/9/25",
        "2025-3-9",
        " 2025-03-09",
        "2025-03-09x",
    ]
    cases = [(text, date(2025, 3, 9)) for text in valid] + [
        (text, None) for text in invalid
    ]
    expect(dates.parse_local_date("x"), "string", cases)


def test_calendar_months_between_ignores_day_of_month(expect):
    cases = [
        (date(2026, 1, 31), 0),
        (date(2026, 2, 1), 1),
        (date(2027, 1, 1), 12),
        (None, None),
    ]
    expect(dates.calendar_months_between("x", "DATE '2026-01-30'"), "date", cases)


def test_utc_date_and_hour_ignore_session_time_zone(expect):
    after_midnight = parse_utc("2025-03-09 00:10")
    pre_epoch = parse_utc("1969-12-31 23:59:59.5")
    expect(
        dates.utc_date("x"),
        "timestamp",
        [(after_midnight, date(2025, 3, 9)), (pre_epoch, date(1969, 12, 31))],
    )
    expect(dates.utc_hour("x"), "timestamp", [(after_midnight, datetime(2025, 3, 9))])


def test_clean_source_lowercases_and_trims_spaces_but_not_tabs(expect):
    non_ascii = "\N{NO-BREAK SPACE} BOLETÍN\N{IDEOGRAPHIC SPACE}"
    cases = [
        (" FB ", "fb"),
        (non_ascii, "boletín"),
        ("\tGoogle", "\tgoogle"),
        ("  ", ""),
        (None, None),
    ]
    expect(clean_source("x"), "string", cases)


def test_source_to_channel_requires_exact_match(expect):
    cases = [
        ("ig", "meta"),
        ("youtube", "google"),
        ("klaviyo", "email"),
        ("fb_ads", "other"),
    ]
    expect(
        source_to_channel("x"), "string", [*cases, ("", "organic"), (None, "organic")]
    )


def test_custom_channel_mapping_supports_special_characters(expect):
    special_sources = ["o'reilly", "back\\slash", "${source}"]
    cases = [(source, "email") for source in special_sources] + [("fb", "other")]
    expect(source_to_channel("x", {"email": special_sources}), "string", cases)


def test_grain_key_is_null_if_any_part_is_null(expect):
    cases = [(date(2026, 1, 2), "2026-01-02|meta|3"), (None, None)]
    expect(grain_key("x", "'meta'", "3"), "date", cases)


def actions(*entries):
    return [
        {"action_type": action_type, "value": value} for action_type, value in entries
    ]


def test_action_value_uses_first_exact_type_match(expect):
    cases = [
        (actions(("view", "12"), ("purchase", "2"), ("purchase", "5")), 2),
        (actions(("purchase", None), ("purchase", "5")), 0),
        (actions(("PURCHASE", "4"), (None, "1")), 0),
        (actions(("purchase", "pending")), None),
        ([], 0),
        (None, 0),
    ]
    expect(action_value("x", "'purchase'"), ACTION_LIST_TYPE, cases)


def test_action_types_are_deduplicated(expect):
    cases = [
        (actions(("a", "1"), (None, "1"), ("b", None), ("a", "2")), ["a", "b"]),
        (None, []),
    ]
    expect(action_types("x", "x"), ACTION_LIST_TYPE, cases)

"""Tests for data dictionary column profiling and the customer orders view."""

import re
from datetime import date

import pytest

from spendtrace.functions.amounts import cast_decimals_to_double
from spendtrace.jobs.catalog import profile_columns
from spendtrace.operators import views
from spendtrace.plans.inputs import Inputs
from spendtrace.session import create_literal_df
from spendtrace.storage.warehouse import Relation, View, scratch_warehouse
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    run_sql_definition,
    parse_utc,
)

SCHEMA = (
    "label string, day date, total bigint, flag boolean, amount double, seen timestamp"
)
EPOCH, LATER = date(1970, 1, 1), date(2026, 1, 1)
ROWS = [
    ("", EPOCH, 0, False, 0.0, parse_utc("2026-01-01")),
    ("a", LATER, 2**62, True, None, parse_utc("2026-01-01")),
    ("A", LATER, 2**62 + 1, True, 1.5, parse_utc("2026-01-01T00:00:00.000001")),
    (None,) * 6,
]


def test_profile_grouping_key_count_is_independent_of_column_count(spark, capsys):
    df = spark.range(9).selectExpr(*(f"id % {n} AS c{n}" for n in range(1, 10)))
    profile_df = profile_columns(df)
    profile_df.explain()
    grouping_keys = re.findall(r"Aggregate\(keys?=\[(.*?)\]", capsys.readouterr().out)
    assert max(key.count("#") for key in grouping_keys) == 4
    assert_rows_equal(
        profile_df.select("position", "distinct_values"), [(n, n) for n in range(1, 10)]
    )


def test_profile_distinguishes_nulls_from_blanks_and_handles_empty_input(spark):
    expected = [
        ("label", 1, 4, 1, 3, None, None),
        ("day", 2, 4, 1, 2, EPOCH, LATER),
        ("total", 3, 4, 1, 3, None, None),
        ("flag", 4, 4, 1, 2, None, None),
        ("amount", 5, 4, 2, None, None, None),
        ("seen", 6, 4, 1, 2, None, None),
    ]
    assert_rows_equal(profile_columns(create_literal_df(spark, ROWS, SCHEMA)), expected)
    empty_profile_df = profile_columns(
        create_literal_df(spark, [], "day date, amount double")
    )
    assert_rows_equal(
        empty_profile_df,
        [("day", 1, 0, 0, 0, None, None), ("amount", 2, 0, 0, None, None, None)],
    )


@pytest.mark.parametrize("min_hot_rows", [1, 10])
def test_customer_orders_view_is_independent_of_hot_key_threshold(
    hostile_session, awkward_dir, min_hot_rows
):
    orders = Relation(Inputs(hostile_session, awkward_dir).orders(), "orders")
    view = View(views.customer_orders_view(min_hot_rows), {"stage_orders": orders})
    published = scratch_warehouse(hostile_session).publish_view(
        "split", "numbered", view
    )
    assert_tables_equal(
        cast_decimals_to_double(published.rows),
        run_sql_definition(awkward_dir, "customer_orders"),
    )

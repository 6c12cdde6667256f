"""Tests comparing batch queries with their SQL definitions. See `test_recovery` for streaming."""

import inspect
from pathlib import Path

import pytest

from spendtrace.plans import named_queries
from spendtrace.plans.definitions import has_sql_definition
from tests.support import STREAMED_QUERIES, assert_tables_equal, run_sql_definition

QUERIES = named_queries()
QUERIES_WITH_DEFINITIONS = [
    name
    for name in QUERIES
    if has_sql_definition(name) and name not in STREAMED_QUERIES
]
# These queries have a step that could fail on empty input: an aggregate, a threshold or a loop.
EMPTY_INPUT_SENSITIVE_QUERIES = [
    "extract_and_load",
    "quality_suite",
    "check_revenue_reconciles",
    "channel_rolling_efficiency",
    "cohort_ltv_dense",
    "customer_rfm",
    "revenue_concentration",
    "customer_households",
    "conversion_paths",
    "multi_touch_attribution",
    "campaign_attributed_roas",
    "ad_window_backfill",
    "scheduled_report_history",
    "stream_order_changes",
]


@pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_QUERIES)
def test_query_matches_sql_definition_on_empty_tables(name, spark, empty_dir):
    assert_tables_equal(
        QUERIES[name](spark, empty_dir), run_sql_definition(empty_dir, name)
    )


def test_every_query_is_documented_and_requires_only_spark_and_data_dir():
    catalogue = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    for name, query in QUERIES.items():
        assert f"[`{name}`]" in catalogue
        assert len(inspect.getdoc(query).splitlines()) == 1
        inspect.signature(query).bind("spark", "data_dir")

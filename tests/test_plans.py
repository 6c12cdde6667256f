"""Tests for the scans and shuffles in the core models' physical plans."""

import re

import pytest

from spendtrace.operators import attribution, campaigns, households, refunds
from spendtrace.operators.cohorts import cohort_ltv
from spendtrace.operators.customer_value import customer_lifetime
from spendtrace.operators.customers import customer_orders
from spendtrace.operators.journeys import visitor_journeys
from spendtrace.plans.inputs import Inputs
from spendtrace.plans.quality import quality_suite
from spendtrace.sources.landed import get_accepted_records
from spendtrace.sources.meta_pages import parse_meta_pages
from spendtrace.sources.order_exports import parse_order_exports
from spendtrace.sources.tables import LOADED_AT

UNSCALABLE_OPERATOR_PATTERN = (
    r"CartesianProduct|NestedLoopJoin|EvalPython|Exchange SinglePartition"
)


@pytest.fixture
def inputs(hostile_session, awkward_dir):
    return Inputs(hostile_session, awkward_dir)


@pytest.fixture
def plan_of(capsys):
    def get_validated_plan(df):
        df.explain()
        plan = capsys.readouterr().out
        assert not re.search(UNSCALABLE_OPERATOR_PATTERN, plan)
        return plan

    return get_validated_plan


def count_shuffles_by(column, plan):
    return plan.count(f"Exchange hashpartitioning({column}#")


def test_customer_orders_shuffles_once_with_hot_customer(inputs, plan_of):
    plan = plan_of(customer_orders(inputs.orders()))
    assert count_shuffles_by("customer_id", plan) == 1
    assert re.search(r"hashpartitioning\(customer_id#\d+, _slice", plan)


def test_channel_mart_has_no_join_or_window_and_prunes_unused_columns(inputs, plan_of):
    plan = plan_of(inputs.channel_days())
    assert count_shuffles_by("customer_id", plan) == 1
    assert not re.search(f"Join|Window|campaign_name|{LOADED_AT}", plan)


@pytest.mark.parametrize("analysis", [cohort_ltv, customer_lifetime])
def test_customer_analyses_shuffle_by_customer_once(inputs, plan_of, analysis):
    plan = plan_of(analysis(inputs.orders()))
    assert len(re.findall(r"hashpartitioning\(customer_id#\d+, \d+\)", plan)) == 1
    assert "Join" not in plan


def test_order_deduplication_uses_partial_aggregation(inputs, plan_of):
    plan = plan_of(inputs.current_orders())
    assert "partial_max" in plan
    assert "PushedFilters: [IsNotNull(order_id)]" in plan


def test_matching_refunds_to_sales_adds_no_shuffle(inputs, plan_of):
    plan = plan_of(refunds.refund_adjusted_roas(inputs.ads(), inputs.orders(LOADED_AT)))
    assert count_shuffles_by("order_id", plan) == 2


def test_filtering_parsed_records_does_not_repeat_parsing(inputs, plan_of):
    pages_plan = plan_of(
        get_accepted_records(parse_meta_pages(inputs.table("meta_insight_pages")))
    )
    exports_plan = plan_of(
        get_accepted_records(parse_order_exports(inputs.table("order_export_files")))
    )
    assert pages_plan.count('{"items":') == 1
    assert exports_plan.count("regexp_extract_all(content") == 1
    assert "Exchange" not in pages_plan + exports_plan


def test_as_of_join_partitions_by_customer_and_week(inputs, plan_of):
    plan = plan_of(
        attribution.last_paid_touch(inputs.current_orders(), inputs.sessions())
    )
    assert re.search(
        r"hashpartitioning\(customer_id#\d+, trunc\(order_date#\d+, week\)", plan
    )


def test_rank_limits_are_applied_before_shuffle(inputs, plan_of):
    top_campaigns_df = campaigns.top_campaigns(inputs.current_campaign_days())
    for df in (top_campaigns_df, households.device_links(inputs.sessions())):
        assert re.search(r"WindowGroupLimit .*Partial", plan_of(df))


def test_journeys_scan_sessions_once_with_hot_visitor(inputs, plan_of):
    plan = plan_of(visitor_journeys(inputs.touches()))
    assert re.search(r"hashpartitioning\(visitor_id#\w+, _slice", plan)
    assert len(re.findall(r"FileScan parquet \[[^\]]*utm_source", plan)) == 1
    assert plan.count("Exchange hashpartitioning") == 2


def test_quality_suite_scans_orders_once_excluding_totals(spark, awkward_dir, capsys):
    quality_suite(spark, awkward_dir).explain("formatted")
    assert capsys.readouterr().out.count("shop_orders.parquet") == 1

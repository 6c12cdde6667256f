"""Tests for channel and spend models, using brute force, synthetic effects and held-out days."""

import math
import tracemalloc
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise, permutations

import numpy as np
import pytest

from spendtrace.estimation import channel_credit, forecast
from spendtrace.estimation.source_suggestions import suggest_channels
from spendtrace.functions.channels import CHANNELS
from spendtrace.operators.staging import with_channel
from spendtrace.plans import attribution, campaigns, channels
from spendtrace.plans.inputs import Inputs
from spendtrace.session import create_literal_df
from tests.support import (
    query_definition_result,
    assert_rows_equal,
    run_sql_definition,
    collect_rows,
    create_staged_orders_df,
)

MART_SCHEMA = """
    date_day date, channel string, spend double, platform_conversions double, orders double,
    new_customers double
"""
FIRST_DAY = date(2025, 1, 1)


@pytest.fixture(scope="module")
def walks(awkward_dir):
    """Return the ordered channel path and conversion flag for each journey."""
    query = """
        SELECT list(channel ORDER BY place), count(order_id) > 0
        FROM journey_sessions
        GROUP BY visitor_id, journey_number
    """
    return query_definition_result(awkward_dir, query, about="journey_sessions")


def create_synthetic_mart(spark, meta_spend, google_spend, outcome):
    """Build a mart from daily spend, using `outcome` for both orders and new customers."""
    rows = []
    for offset, sales in enumerate(outcome):
        day = FIRST_DAY + timedelta(offset)
        spend_by_channel = {"meta": meta_spend[offset], "google": google_spend[offset]}
        rows += [
            (day, channel, spend, spend / 10, 0, 0)
            for channel, spend in spend_by_channel.items()
            if spend
        ]
        rows.append((day, "organic", 0, 0, sales, sales))
    return create_literal_df(
        spark, [*rows, (None, "meta", 1e9, 1e9, 1e9, 1e9)], MART_SCHEMA
    )


def test_shapley_values_equal_mean_marginal_contribution_over_permutations(
    hostile_session, awkward_dir, walks
):
    def compute_conversion_rate(coalition):
        outcomes = [
            converted for path, converted in walks if set(path) <= set(coalition)
        ]
        return np.mean(outcomes) if outcomes else 0

    contributions = defaultdict(list)
    for ordering in permutations(CHANNELS):
        for i, channel in enumerate(ordering):
            contributions[channel].append(
                compute_conversion_rate(ordering[: i + 1])
                - compute_conversion_rate(ordering[:i])
            )
    channel_outcomes = {
        c: [converted for path, converted in walks if c in path] for c in CHANNELS
    }
    expected = [
        (
            c,
            len(channel_outcomes[c]),
            sum(channel_outcomes[c]),
            np.mean(contributions[c]),
        )
        for c in CHANNELS
    ]
    assert_rows_equal(
        attribution.shapley_attribution(hostile_session, awkward_dir), expected
    )


def test_markov_attribution_matches_iterative_reference(
    hostile_session, awkward_dir, walks
):
    transitions = defaultdict(Counter)
    for path, converted in walks:
        for state, next_state in pairwise(
            ["start", *path, "conversion" if converted else "exit"]
        ):
            transitions[state][next_state] += 1

    def compute_conversion_prob(removed_channel=None):
        probs = defaultdict(float, conversion=1.0)
        for _ in range(3000):
            for state in transitions.keys() - {removed_channel}:
                counts = transitions[state]
                probs[state] = (
                    sum(probs[next_state] * n for next_state, n in counts.items())
                    / counts.total()
                )
        return probs["start"]

    removal_effects = {
        channel: 1 - compute_conversion_prob(channel) / compute_conversion_prob()
        for channel in CHANNELS
    }
    scale = sum(converted for _, converted in walks) / sum(removal_effects.values())
    expected = [
        (c, compute_conversion_prob(), compute_conversion_prob(c), e, e * scale)
        for c, e in removal_effects.items()
    ]
    assert_rows_equal(
        attribution.markov_attribution(hostile_session, awkward_dir), expected
    )


def test_markov_attribution_is_null_without_conversions(spark, awkward_dir):
    sessions_df = (
        Inputs(spark, awkward_dir)
        .sessions()
        .filter("order_id IS NULL AND channel = 'meta'")
    )
    assert_rows_equal(
        channel_credit.compute_markov_attribution(sessions_df),
        [("meta", 0, 0, None, None)],
    )


def test_budget_allocation_is_optimal(spark, medium_dir):
    curves = {
        row[:2]: row[4:6]
        for row in collect_rows(
            run_sql_definition(medium_dir, "campaign_response_curves")
        )
    }
    allocation = collect_rows(campaigns.budget_allocation(spark, medium_dir))
    assert {row[:2] for row in allocation} == {
        key for key, (elasticity, _) in curves.items() if 0 < elasticity < 1
    }
    elasticity, intercept = np.array([curves[row[:2]] for row in allocation]).T
    current, _, proposed, value = np.array([row[2:] for row in allocation]).T

    def compute_upper_bound(multiplier):
        """Return the Lagrangian dual bound on total value, relaxing the budget constraint."""
        log_optimal_spend = (np.log(elasticity / multiplier) + intercept) / (
            1 - elasticity
        )
        spend = np.exp(
            np.clip(log_optimal_spend, np.log(current / 2), np.log(current * 2))
        )
        return np.sum(
            np.exp(intercept) * spend**elasticity - multiplier * (spend - current)
        )

    assert value == pytest.approx(np.exp(intercept) * proposed**elasticity)
    assert proposed.sum() == pytest.approx(current.sum())
    assert np.all((proposed >= current / 2) & (proposed <= current * 2))
    assert value.sum() >= (1 - 1e-6) * min(
        map(compute_upper_bound, np.geomspace(0.01, 100, 20_000))
    )


def test_forecast_error_is_within_tolerance_of_weekday_baseline(spark, medium_dir):
    query = "SELECT date_day, channel, revenue FROM channel_daily"
    revenue_rows = query_definition_result(medium_dir, query, about="channel_daily")
    revenue = defaultdict(
        float, {(day, channel): total for day, channel, total in revenue_rows}
    )
    lookback_dates = [channels.FORECAST_FROM - timedelta(lag) for lag in range(1, 29)]
    rows = collect_rows(channels.revenue_forecast(spark, medium_dir))

    assert len({row[:2] for row in rows}) == len(rows) == 140
    for day, channel, actual, baseline, _ in rows:
        same_weekday_revenue = [
            revenue[d, channel] for d in lookback_dates if d.weekday() == day.weekday()
        ]
        assert (actual, baseline) == pytest.approx(
            (revenue[day, channel], np.mean(same_weekday_revenue))
        )
    actual, baseline, predicted = np.array([row[2:] for row in rows]).T
    assert np.abs(predicted - actual).sum() <= 1.25 * np.abs(baseline - actual).sum()


def test_forecast_does_not_leak_future_data(spark, awkward_dir):
    orders_df = Inputs(spark, awkward_dir).orders()
    forecast_start = date(2025, 12, 20)
    with_future_df, history_only_df = (
        forecast.forecast_revenue(input_df, forecast_start).drop("actual_revenue")
        for input_df in (
            orders_df,
            orders_df.filter(f"order_date < '{forecast_start}'"),
        )
    )
    assert_rows_equal(with_future_df, history_only_df)
    assert all(math.isfinite(row.forecast_revenue) for row in history_only_df.collect())


def test_suggests_channels_for_unmapped_sources_by_spelling_or_campaign_tags(spark):
    utm_sources = ["facebok", "Google-CPC", "news letter", "partner_12", "fb"]
    orders_df = create_staged_orders_df(
        spark, [("1", "A", None, 5.0, source) for source in utm_sources]
    )
    visits = (
        [("instagram", "c1")] * 40
        + [("social_paid", "c1")] * 10
        + [("partner_12", "c1")]
    )
    sessions_df = with_channel(
        create_literal_df(spark, visits, "utm_source string, utm_campaign string")
    )
    assert_rows_equal(
        suggest_channels(orders_df, sessions_df).select(
            "utm_source", "suggested_channel"
        ),
        [
            ("facebok", "meta"),
            ("google-cpc", "google"),
            ("news letter", "email"),
            ("social_paid", "meta"),
            ("partner_12", None),
        ],
    )


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (attribution.shapley_attribution, 5),
        (attribution.markov_attribution, 0),
        (channels.marketing_mix_model, 2),
        (channels.channel_incrementality, 2),
        (channels.revenue_forecast, 140),
        (channels.utm_channel_suggestions, 0),
        (campaigns.budget_allocation, 0),
    ],
)
def test_models_return_expected_row_count_for_empty_input(
    spark, empty_dir, query, rows
):
    assert len(query(spark, empty_dir).collect()) == rows

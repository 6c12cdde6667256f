"""Tests comparing sketch estimates with exact results, on enough data to force approximation."""

from bisect import bisect_left, bisect_right

from spendtrace.operators import sketches
from spendtrace.plans import attribution, channels
from spendtrace.plans.inputs import Inputs
from tests.support import (
    query_definition_result,
    assert_rows_equal,
    collect_rows,
    connect_duckdb,
    create_staged_orders_df,
)


def test_rolling_customer_estimates_are_within_tolerance(spark, large_dir):
    query = """
        SELECT order_date, coalesce(channel, 'all'), list(DISTINCT customer_id)
        FROM stage_orders
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY order_date, ROLLUP (channel)
    """
    exact_rows = query_definition_result(large_dir, query, about="stage_orders")
    customers = {
        (day.toordinal(), channel): set(ids) for day, channel, ids in exact_rows
    }
    estimates = collect_rows(channels.approx_rolling_customers(spark, large_dir))
    assert sorted(
        (day.toordinal(), channel) for day, channel, *_ in estimates
    ) == sorted(customers)

    for col_index, window_days in enumerate((7, 28, 90), start=2):
        num_within_tolerance = 0
        for row in estimates:
            daily_ids = (
                customers.get((row[0].toordinal() - lag, row[1]), ())
                for lag in range(window_days)
            )
            exact = len(set().union(*daily_ids))
            assert abs(row[col_index] - exact) <= max(0.15 * exact, 3)
            num_within_tolerance += abs(row[col_index] - exact) <= max(0.05 * exact, 2)
        assert num_within_tolerance >= 0.95 * len(estimates)


def test_channel_overlap_estimates_are_within_tolerance(spark, large_dir):
    query = "SELECT channel, list(customer_id) FROM stage_orders GROUP BY channel"
    customers = {
        channel: set(ids) - {None}
        for channel, ids in query_definition_result(large_dir, query, "stage_orders")
    }
    pairs = channels.approx_channel_overlap(spark, large_dir).collect()
    assert len(pairs) == 10
    for pair in pairs:
        a = customers[pair.channel_a]
        b = customers[pair.channel_b]
        cases = [
            (pair.customers_a, a),
            (pair.customers_b, b),
            (pair.customers_either, a | b),
        ]
        assert all(
            abs(estimate - len(exact)) <= 0.05 * len(exact) for estimate, exact in cases
        )
        assert abs(pair.customers_both - len(a & b)) <= 0.05 * len(a | b)
        assert pair.jaccard == pair.customers_both / pair.customers_either


def test_overlap_excludes_channels_with_only_null_customer_ids(spark):
    order_rows = [
        ("1", "A", None, 1.0, "fb"),
        ("2", "A", None, 1.0, ""),
        ("3", "", None, 1.0, ""),
    ]
    overlap_df = sketches.channel_overlap(
        create_staged_orders_df(spark, [*order_rows, ("4", None, None, 1.0, "x")])
    )
    assert_rows_equal(overlap_df, [("meta", "organic", 1, 2, 2, 1, 0.5)])


def test_quantiles_are_observed_values_within_rank_tolerance(spark, large_dir):
    query = """
        SELECT date_trunc('month', order_date)::DATE, channel,
               list(revenue::DOUBLE ORDER BY revenue)
        FROM stage_orders
        WHERE order_date IS NOT NULL AND revenue > 0
        GROUP BY ALL
    """
    sales = {
        (month, channel): revenues
        for month, channel, revenues in query_definition_result(
            large_dir, query, "stage_orders"
        )
    }
    for row in channels.approx_order_value_quantiles(spark, large_dir).collect():
        values = sales.pop((row.month, row.channel))
        assert row.orders == len(values)
        for name, quantile in sketches.ORDER_VALUE_QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tolerance = 0.005 * len(values) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )
    assert not sales


def test_heavy_visitors_include_all_heavy_hitters_and_exclude_infrequent_visitors(
    spark, large_dir
):
    session_counts = connect_duckdb(large_dir).sql("""
        SELECT date_trunc('month', started_at AT TIME ZONE 'UTC')::DATE AS month, visitor_id,
               count(*), sum(count(*)) OVER (PARTITION BY month)
        FROM web_sessions
        WHERE visitor_id IS NOT NULL
        GROUP BY month, visitor_id
    """)
    exact = {
        (month, visitor): counts
        for month, visitor, *counts in session_counts.fetchall()
    }
    estimates = collect_rows(attribution.approx_heavy_visitors(spark, large_dir))
    heavy_hitters = {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in estimates}
    for month, visitor, estimate, reported_total in estimates:
        count, total = exact[month, visitor]
        assert reported_total == total
        assert abs(estimate - count) <= 0.005 * total <= count


def test_sketches_return_no_rows_for_empty_input(spark, empty_dir):
    inputs = Inputs(spark, empty_dir)
    assert sketches.rolling_customers(inputs.orders()).isEmpty()
    assert sketches.channel_overlap(inputs.orders()).isEmpty()
    assert sketches.order_value_quantiles(inputs.orders()).isEmpty()
    assert sketches.heavy_visitors(inputs.sessions()).isEmpty()

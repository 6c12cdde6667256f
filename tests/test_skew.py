"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, to_json

from spendtrace.operators import paths, sequences, versions
from spendtrace.operators.components import connected_components
from spendtrace.operators.customer_value import early_outcomes
from spendtrace.operators.customers import customer_timeline
from spendtrace.operators.journeys import journey_touches
from spendtrace.operators.sequences import Sequences
from spendtrace.operators.skew import (
    MIN_HOT_ROWS_SETTING,
    find_hot_keys,
    join_with_skew_handling,
    repeat_rows,
    with_group_aggregates,
)
from spendtrace.operators.staging import with_channel
from spendtrace.plans.inputs import Inputs
from spendtrace.session import configured, create_literal_df
from spendtrace.sources.tables import LOADED_AT
from tests.support import (
    query_definition_result,
    assert_rows_equal,
    run_sql_definition,
    collect_rows,
    create_staged_orders_df,
    table,
    parse_utc,
)

ORDERED_WINDOW = "PARTITION BY key ORDER BY step NULLS LAST, value NULLS LAST"
CUMULATIVE_WINDOW = f"{ORDERED_WINDOW} ROWS UNBOUNDED PRECEDING"


@pytest.fixture
def uncoalesced(spark):
    """Yield a session with AQE coalescing disabled, so each shuffle partition is its own task."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        MIN_HOT_ROWS_SETTING: "500",
    }
    with configured(spark, conf):
        yield spark


def create_skewed_df(spark, step_expr):
    """Create 30,000 rows where a third share one hot key and another third have a null key."""
    return spark.range(30_000, numPartitions=5).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'guest' WHEN 1 THEN string(id % 1000) END AS key",
        f"{step_expr} AS step",
        "nullif(coalesce(step, 5) % 7, 0) AS value",
    )


def get_max_partition_share(df):
    sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def test_find_hot_keys_returns_only_keys_above_skew_threshold(uncoalesced):
    df = create_skewed_df(uncoalesced, "id")
    hot_keys = find_hot_keys(df, "key")
    assert_rows_equal(
        df.filter(hot_keys.match).select("key").distinct(), [("guest",), (None,)]
    )
    assert df.filter(~hot_keys.match).count() == 10_000
    assert find_hot_keys(df.filter(~hot_keys.match), "key") is None


@pytest.mark.parametrize(
    "step",
    ["pmod(hash(id), 100000)", "nullif(id % 40, 7)", "if(id % 10 = 0, id, 15000)", "3"],
    ids=["distinct", "ties and nulls", "mostly copies", "all copies"],
)
def test_sliced_sequences_match_window_functions_and_reduce_skew(uncoalesced, step):
    df = create_skewed_df(uncoalesced, step)
    sliced_df = (
        Sequences.of(df, "key", ["step", "value"])
        .with_columns(
            place=sequences.position(),
            opening=sequences.first_value("value"),
            least=sequences.running_min("value"),
            before=sequences.previous_row("value"),
        )
        .with_columns(
            changes=sequences.running_total("int(NOT value <=> before.value)")
        )
        .rows()
        .withColumn("before", to_json("before"))
    )
    baseline_df = df.selectExpr(
        "*",
        f"row_number() OVER ({ORDERED_WINDOW}) AS place",
        f"first(value) OVER ({CUMULATIVE_WINDOW}) AS opening",
        f"min(value) OVER ({CUMULATIVE_WINDOW}) AS least",
        f"lag(struct(value)) OVER ({ORDERED_WINDOW}) AS before",
    ).selectExpr(
        "* EXCEPT (before)",
        "to_json(before)",
        "sum(int(NOT value <=> before.value)) OVER (PARTITION BY key ORDER BY place)",
    )
    assert_rows_equal(sliced_df, baseline_df)
    assert get_max_partition_share(baseline_df) > 1 / 3
    assert get_max_partition_share(sliced_df) < 0.3


def test_hot_customer_is_preaggregated_before_window(hostile_session):
    order_rows = [
        (str(n), "guest", f"2026-01-0{1 + n % 3}", 2.5, "fb") for n in range(3000)
    ]
    timeline_df = customer_timeline(
        create_staged_orders_df(hostile_session, order_rows)
    )
    assert_rows_equal(timeline_df.select("orders", "revenue"), [(1000, 2500)] * 3)


def test_preaggregating_hot_customer_preserves_first_order(
    hostile_session, awkward_dir
):
    query = """
        SELECT customer_id, first_order_date, acquisition_channel,
               min(revenue) FILTER (is_first_order), coalesce(sum(revenue), 0),
               count(*) FILTER (order_date > first_order_date AND revenue > 0) > 0
        FROM customer_orders
        WHERE customer_id IS NOT NULL AND order_date <= first_order_date + 10
        GROUP BY ALL
    """
    outcomes_df = early_outcomes(Inputs(hostile_session, awkward_dir).orders(), days=10)
    assert_rows_equal(
        outcomes_df,
        query_definition_result(awkward_dir, query, about="customer_orders"),
    )


def test_salted_group_aggregates_match_window_aggregates(spark):
    df = create_skewed_df(spark, "id").dropna()
    salted_df = with_group_aggregates(df, ["key"], "step", total=("sum", "value"))
    assert_rows_equal(
        salted_df, df.selectExpr("*", "sum(value) OVER (PARTITION BY key)")
    )


def test_repeat_rows_distributes_copies_across_partitions(uncoalesced):
    counts = {"a": 20_001, "b": 500, "c": 1, "d": 0}
    repeated_df = repeat_rows(
        create_literal_df(uncoalesced, counts.items(), "key string, n bigint"), "n"
    )
    assert Counter(row.key for row in repeated_df.collect()) == Counter(counts)
    assert get_max_partition_share(repeated_df) < 0.2


def test_every_version_is_either_current_or_superseded(hostile_session, awkward_dir):
    df = Inputs(hostile_session, awkward_dir).orders(LOADED_AT)
    current_df = versions.current_orders(df)
    superseded_df = versions.get_superseded_rows(df, current_df, ["order_id"])
    assert_rows_equal(
        superseded_df.unionByName(current_df.drop("versions")),
        df.dropna(subset="order_id"),
    )


@pytest.mark.parametrize("places", [1, 3, 100])
def test_long_paths_in_top_n_are_not_truncated(spark, awkward_dir, monkeypatch, places):
    monkeypatch.setattr(paths, "STEPS_PER_PIECE", 2)
    top_paths_df = paths.conversion_paths(Inputs(spark, awkward_dir).touches(), places)
    assert_rows_equal(
        top_paths_df,
        run_sql_definition(awkward_dir, "conversion_paths").filter(
            f"place <= {places}"
        ),
    )


def test_top_path_candidates_exclude_one_off_crawler_path(hostile_session):
    start = parse_utc("2025-07-01")
    crawler_rows = [
        (n, 0, None, start, ["fb", ""][n % 2], None, None, start) for n in range(3000)
    ]
    buyer_rows = [
        (3000 + n, n, None, start, "email", None, str(n), start) for n in range(3)
    ]
    touches_df = journey_touches(
        with_channel(table(hostile_session, "web_sessions", crawler_rows + buyer_rows))
    )
    assert_rows_equal(
        paths.find_top_path_candidates(touches_df, places=1).select("path"),
        [("email",)] * 2,
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain_edges = [(node, node + 1) for node in range(400)]
    star_edges = [(1000, node) for node in range(1001, 1400)]
    random_edges = [tuple(rng.sample(range(2000, 2600), 2)) for _ in range(280)]
    edges = [*chain_edges, *star_edges, *random_edges, (1, 0), (0, 1)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    labels = collect_rows(
        connected_components(create_literal_df(spark, edges, "a int, b int"))
    )
    assert sorted(node for node, _ in labels) == sorted(component_by_node)
    assert all(label in component_by_node[node] for node, label in labels)
    assert len({label for _, label in labels}) == len(
        set(map(min, component_by_node.values()))
    )


@pytest.mark.parametrize("common", ["id", "7", "NULL"])
def test_skew_join_matches_inner_join_and_keeps_hot_key_distributed(
    hostile_session, common
):
    df = hostile_session.range(0, 900, 1, 6).selectExpr(
        f"if(id % 3 = 0, {common}, id) key", "id"
    )
    lookup_df = hostile_session.range(800).selectExpr("id AS key", "-id AS name")
    joined_df = join_with_skew_handling(df, lookup_df, "key")
    assert_rows_equal(joined_df, df.join(lookup_df, "key"))
    partition_counts_df = joined_df.groupBy("key", spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 51

"""Query plan tests checking that incremental batches do not shuffle the large stored tables."""

import re
from datetime import date

import pytest

from spendtrace.incremental.marts import IncrementalChannelMarts, IncrementalCohortMart
from spendtrace.incremental.versioned import StoredOrders
from spendtrace.plans.inputs import Inputs
from spendtrace.session import create_literal_df
from spendtrace.storage import batch_table
from spendtrace.storage.batch_table import BatchTable
from spendtrace.storage.buckets import NAMESPACE
from spendtrace.storage.files import committing_writer
from spendtrace.streaming.retracting import LiveOrderTotals
from tests.support import assert_rows_equal, create_staged_orders_df, table, parse_utc

ORDER_ROWS = [
    ("1", "guest", "2026-01-01", 1.0, "fb"),
    *(
        (str(order_id), "guest", "2026-02-01", 2.0, "email")
        for order_id in range(100, 140)
    ),
    ("2", "A", "2026-01-01", 4.0, "fb"),
    ("3", "A", "2026-02-01", 8.0, "email"),
    ("4", None, "2026-01-01", 16.0, "fb"),
    ("5", None, "2026-02-01", 32.0, "email"),
]
JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)
SCHEMA = "key string, value bigint"


def delete_first_orders(spark):
    rows = [
        (int(order_id), parse_utc("2026-06-01"), "delete", order_id, *[None] * 4)
        for order_id in "124"
    ]
    return table(spark, "order_changes", rows)


def create_order_merge_job(spark):
    job = StoredOrders(spark)
    job.initialise(create_staged_orders_df(spark, ORDER_ROWS))
    job.apply(1, *job.prepare(delete_first_orders(spark)))
    return job


def assert_bucketed_scans(plans, *table_names):
    """Assert each table's snapshot scans are bucketed, which Spark reports only if it avoids a shuffle."""
    for name in table_names:
        scans = [
            node
            for node in plans.split("\n\n")
            if f"/{name}/0000000000.snapshot" in node
        ]
        assert scans and all("Bucketed: true" in scan for scan in scans), name


@pytest.fixture
def plans_of_batch(monkeypatch, capsys):
    """Provide a function that applies a job's first batch and returns each write's query plan."""

    def explain_and_create_writer(df):
        df.explain("formatted")
        return committing_writer(df)

    def capture_batch_plans(job, *inputs):
        monkeypatch.setattr(batch_table, "committing_writer", explain_and_create_writer)
        job.apply(1, *job.prepare(*inputs))
        return capsys.readouterr().out

    return capture_batch_plans


def test_restatements_aggregate_orders_before_shuffling_by_customer(
    hostile_session, capsys
):
    restatements_df = create_order_merge_job(hostile_session).acquisition_restatements(
        1
    )
    restatements_df.explain()
    exchange_pattern = r"Exchange hashpartitioning\((?:coalesce\()?customer_id#.*\n(.*)"
    exchange_inputs = re.findall(exchange_pattern, capsys.readouterr().out)
    assert exchange_inputs and all("Aggregate" in node for node in exchange_inputs)
    expected_change = (JANUARY, "meta", FEBRUARY, "email", "rechanneled")
    assert_rows_equal(
        restatements_df, [("guest", *expected_change), ("A", *expected_change)]
    )


def test_channel_marts_recompute_first_orders_with_bucketed_scans(
    hostile_session, empty_dir, plans_of_batch, tmp_path
):
    inputs = Inputs(hostile_session, empty_dir)
    job = IncrementalChannelMarts(hostile_session, str(tmp_path))
    job.initialise(
        inputs.current_campaign_days(),
        create_staged_orders_df(hostile_session, ORDER_ROWS),
    )
    empty_ad_inputs = inputs.table("meta_insight_pages"), inputs.table(
        "google_ads_batches"
    )
    plans = plans_of_batch(job, *empty_ad_inputs, delete_first_orders(hostile_session))
    assert_bucketed_scans(plans, "orders", "histories")
    mart_df = job.read().select(
        "date_day", "orders", "new_customers", "new_customer_revenue"
    )
    assert_rows_equal(mart_df, [(FEBRUARY, 42, 3, 42)])

    (snapshot_dir,) = tmp_path.glob("histories/*.snapshot/*")
    guest_df = hostile_session.read.parquet(str(snapshot_dir)).filter(
        "customer_id = 'guest'"
    )
    assert guest_df.select("key_bucket").distinct().count() > 2


def test_lookup_uses_bucketed_scan_after_catalog_entry_is_dropped(
    hostile_session, tmp_path, capsys
):
    def open_table():
        return BatchTable(
            hostile_session, f"{tmp_path}/a b%/items", SCHEMA, ["key"], buckets=3
        )

    df = create_literal_df(hostile_session, [(None, 1), ("", 2), ("a", 3)], SCHEMA)
    open_table().replace(0, df)
    hostile_session.sql(f"DROP DATABASE {NAMESPACE} CASCADE")
    actual_df = open_table().lookup(df.filter("value != 2").select("key"), as_of=0)
    actual_df.explain("formatted")
    assert_bucketed_scans(capsys.readouterr().out, "items")
    assert_rows_equal(actual_df, [(None, 1), ("a", 3)])


def test_partitioned_snapshot_without_bucketing_is_readable(spark, tmp_path):
    df = create_literal_df(spark, [("a", 1), ("b", 2)], SCHEMA)
    snapshot_df = df.selectExpr(
        "*", "1 AS _sign", "0 AS _batch", "1 key_buckets", "0 key_bucket"
    )
    writer = committing_writer(snapshot_df).partitionBy("key_buckets", "key_bucket")
    writer.save(f"{tmp_path}/0000000000.snapshot/first")
    items_table = BatchTable(spark, str(tmp_path), SCHEMA, ["key"], buckets=3)
    items_table.upsert(1, create_literal_df(spark, [("b", 3)], SCHEMA))
    for actual_df in (
        items_table.read(),
        items_table.lookup(df.select("key"), as_of=1),
    ):
        assert_rows_equal(actual_df, [("a", 1), ("b", 3)])


def test_reading_merged_orders_does_not_shuffle_unchanged_rows(hostile_session, capsys):
    orders_df = create_order_merge_job(hostile_session).read()
    orders_df.explain("formatted")
    assert_bucketed_scans(capsys.readouterr().out, "orders")
    assert_rows_equal(
        orders_df.select("order_date", "origin"), [(FEBRUARY, "kept")] * 42
    )


def test_live_totals_do_not_shuffle_stored_orders(hostile_session, plans_of_batch):
    job = LiveOrderTotals(hostile_session)
    job.initialise(create_staged_orders_df(hostile_session, ORDER_ROWS))
    assert_bucketed_scans(
        plans_of_batch(job, delete_first_orders(hostile_session)), "orders"
    )
    assert_rows_equal(job.read(), [(FEBRUARY, "email", 42, 120)])


def test_cohort_mart_recomputes_first_orders_with_bucketed_scans(
    hostile_session, plans_of_batch
):
    job = IncrementalCohortMart(hostile_session)
    job.initialise(create_staged_orders_df(hostile_session, ORDER_ROWS))
    columns = ("cohort_key", "active_customers", "revenue")
    expected_initial = [("2026-01-01|meta|0", 2, 21), ("2026-01-01|meta|1", 2, 120)]
    assert_rows_equal(job.read().select(*columns), expected_initial)
    plans = plans_of_batch(job, delete_first_orders(hostile_session))
    assert_bucketed_scans(plans, "orders", "histories")
    assert_rows_equal(job.read().select(*columns), [("2026-02-01|email|0", 2, 120)])

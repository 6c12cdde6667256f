"""Tests for incremental and streaming jobs under failures, restarts, late data and redelivery."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from spendtrace.incremental.marts import IncrementalChannelMarts, IncrementalCohortMart
from spendtrace.incremental.versioned import StoredOrders
from spendtrace.operators.channel_marts import blended_daily
from spendtrace.operators.cohorts import cohort_ltv
from spendtrace.plans import ingestion, named_queries, updates
from spendtrace.plans.inputs import Inputs
from spendtrace.session import SHUFFLE_PARTITIONS, configured
from spendtrace.sources.tables import table_path
from spendtrace.storage import batch_table
from spendtrace.storage.files import committing_writer
from spendtrace.streaming.sources import BATCH_BYTES_SETTING, ChangedSourceError
from tests import example
from tests.support import (
    STREAMED_QUERIES,
    assert_rows_equal,
    assert_tables_equal,
    run_sql_definition,
    create_staged_orders_df,
    table,
    parse_utc,
    write_data_folder,
    write_rows,
)


def stopping_writer(rows):
    """Return a writer that interrupts the job after committing one table of the second batch."""
    writer = committing_writer(rows)
    original_save = writer.save

    def save_and_interrupt(path):
        original_save(path)
        if Path(path).parent.name.startswith("0000000002"):
            raise InterruptedError("stopped by the test")

    writer.save = save_and_interrupt
    return writer


def count_committed_batches(job_dir):
    return len(list((job_dir / "checkpoint" / "commits").glob("[0-9]*")))


def make_first_purchase_rows(customer_ids):
    return [
        (str(n), str(n), "2026-01-01", 5.0, "fb", example.LOADED_AT)
        for n in customer_ids
    ]


def change(change_id, operation, *fields):
    """Build an order change row whose timestamp increases with `change_id`."""
    return (
        change_id,
        parse_utc(f"2026-06-{change_id:02d}"),
        operation,
        *fields,
        *[None] * (5 - len(fields)),
    )


@pytest.mark.parametrize("name", STREAMED_QUERIES)
def test_stream_interrupted_mid_batch_resumes_and_matches_sql_definition(
    name, hostile_session, awkward_dir, tmp_path, monkeypatch
):
    query = named_queries()[name]
    with monkeypatch.context() as patch:
        patch.setattr(batch_table, "committing_writer", stopping_writer)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            query(hostile_session, awkward_dir, folder=str(tmp_path))
    resumed_df = query(hostile_session, awkward_dir, folder=str(tmp_path))
    assert_tables_equal(resumed_df, run_sql_definition(awkward_dir, name))
    assert count_committed_batches(tmp_path) == 3


def test_subsequent_run_ingests_only_new_files(spark, tmp_path):
    landing_dir = Path(table_path(str(tmp_path), "shop_orders"))
    landing_dir.mkdir()
    order_rows = [
        ("2", "A", "2026-02-01", 30.0, "email"),
        ("1", "A", "2026-01-01", 5.0, "fb"),
    ]
    for i, order in enumerate(order_rows):
        write_rows(
            landing_dir / f"{i}.parquet", "shop_orders", [(*order, example.LOADED_AT)]
        )
        customers_df = updates.stream_first_touch(
            spark, str(tmp_path), str(tmp_path / "job")
        )
    assert_rows_equal(
        customers_df, [("A", "1", date(2026, 1, 1), "meta", date(2026, 2, 1), 2, 35)]
    )


@pytest.mark.parametrize(
    "file", ["shop_orders.parquet", "shop_orders.parquet/part 0+.parquet"]
)
def test_single_file_is_split_into_batches_and_rejected_if_modified(
    spark, tmp_path, file
):
    source_path = tmp_path / file
    job_dir = tmp_path / "job"
    source_path.parent.mkdir(exist_ok=True)
    write_rows(source_path, "shop_orders", make_first_purchase_rows(range(3)))
    for _ in range(2):
        customers_df = updates.stream_first_touch(spark, str(tmp_path), str(job_dir))
        assert_rows_equal(customers_df.select("orders"), [(1,)] * 3)
    assert count_committed_batches(job_dir) == 3
    write_rows(source_path, "shop_orders", make_first_purchase_rows(range(6)))
    with pytest.raises(ChangedSourceError):
        updates.stream_first_touch(spark, str(tmp_path), str(job_dir))


def test_backlog_is_split_into_batches_by_byte_limit(spark, tmp_path):
    landing_dir = tmp_path / "shop_orders.parquet"
    landing_dir.mkdir()
    for i in range(6):
        write_rows(
            landing_dir / f"{i}.parquet", "shop_orders", make_first_purchase_rows([i])
        )
    with configured(spark, {BATCH_BYTES_SETTING: "1"}):
        assert (
            updates.stream_first_touch(
                spark, str(tmp_path), str(tmp_path / "job")
            ).count()
            == 6
        )
    assert count_committed_batches(tmp_path / "job") == 6


def test_large_revenues_are_summed_without_overflow(spark, tmp_path):
    content = "order_id,customer_id,order_date,revenue,utm_source\n1,,,9e27\n2,,,9e27\n3,,,1e30"
    exports = [(1, "a.csv", example.LOADED_AT, content)]
    data_dir = write_data_folder(tmp_path, {"order_export_files": exports})
    assert_rows_equal(
        updates.stream_order_exports(spark, data_dir).select("revenue"), [(1.018e30,)]
    )
    loaded_df = ingestion.extract_and_load(spark, data_dir).filter(
        "table_name = 'orders'"
    )
    assert_rows_equal(loaded_df.select("amount"), [(1.018e30,)])


def test_local_mode_uses_one_state_store_per_core_and_preserves_session_config(
    spark, example_dir, tmp_path
):
    with configured(spark, {SHUFFLE_PARTITIONS: "2000"}):
        original_conf = spark.conf.getAll
        assert (
            updates.stream_first_touch(spark, example_dir, str(tmp_path)).count() == 5
        )
        assert spark.conf.getAll == original_conf
    state_stores = (tmp_path / "checkpoint" / "state" / "0").glob("[0-9]*")
    assert len(list(state_stores)) == spark.sparkContext.defaultParallelism


def test_stale_upsert_does_not_restore_deleted_order(spark):
    job = StoredOrders(spark)
    job.initialise(create_staged_orders_df(spark, example.ORDER_ROWS[:2]))
    batches = [
        [change(5, "delete", "1"), change(6, "delete", "unknown")],
        [
            change(4, "upsert", "1", "A"),
            change(3, "upsert", "unknown"),
            change(5, "delete", "1"),
        ],
    ]
    for batch_id, changes in enumerate(batches, start=1):
        job.apply(batch_id, *job.prepare(table(spark, "order_changes", changes)))
    assert_rows_equal(job.read().select("order_id", "origin"), [("2", "kept")])


def test_deleting_first_order_reassigns_acquisition_in_both_daily_marts(
    spark, example_dir
):
    inputs = Inputs(spark, example_dir)
    job = IncrementalChannelMarts(spark)
    job.initialise(inputs.current_campaign_days(), inputs.current_orders())
    empty_ad_dfs = inputs.table("meta_insight_pages"), inputs.table(
        "google_ads_batches"
    )
    deletion_df = table(spark, "order_changes", [change(1, "delete", "12")])
    job.apply(1, *job.prepare(*empty_ad_dfs, deletion_df))

    later_days_df = job.read().filter("date_day >= '2026-02-01'")
    assert_rows_equal(
        later_days_df.select("channel_day_id", "new_customers", "new_customer_revenue"),
        [
            ("2026-02-01|google", 0, 0),
            ("2026-02-01|organic", 0, 0),
            ("2026-04-15|organic", 1, 10),
            ("2026-04-15|other", 0, 0),
        ],
    )
    assert_rows_equal(job.marts.blended_daily(), blended_daily(job.read()))


def test_backdated_order_moves_customer_to_another_cohort(spark):
    backdated = ("0", "B", "2025-11-03", 7.0, "email")
    job = IncrementalCohortMart(spark)
    job.initialise(create_staged_orders_df(spark, example.ORDER_ROWS))
    job.apply(
        1,
        *job.prepare(table(spark, "order_changes", [change(1, "upsert", *backdated)])),
    )
    assert_rows_equal(
        job.read(),
        cohort_ltv(create_staged_orders_df(spark, [*example.ORDER_ROWS, backdated])),
    )


def test_incremental_report_history_matches_full_run(spark, awkward_dir, tmp_path):
    expected = run_sql_definition(awkward_dir, "scheduled_report_history")
    midpoint = date(2025, 10, 10)
    for run_day in (midpoint, midpoint, date(2025, 1, 1)):
        history_df = updates.scheduled_report_history(
            spark, awkward_dir, run_day, str(tmp_path)
        )
        assert_rows_equal(history_df, expected.filter(f"run_day <= '{midpoint}'"))
    assert_rows_equal(
        updates.scheduled_report_history(spark, awkward_dir, None, str(tmp_path)),
        expected,
    )


def test_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        ads_df = updates.ad_window_backfill(spark, awkward_dir, folder=str(tmp_path))
    assert_rows_equal(ads_df, run_sql_definition(awkward_dir, "ad_window_backfill"))

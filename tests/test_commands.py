"""End-to-end CLI tests for the load, build and report jobs."""

import pytest

from spendtrace.cli import main
from spendtrace.plans import models, named_queries
from spendtrace.sources.tables import LOADED_AT, read_table
from spendtrace.storage import scratch
from spendtrace.storage.warehouse import (
    ANALYTICS,
    QUARANTINE,
    RAW,
    REPORTS,
    open_warehouse,
)
from tests import example
from tests.support import (
    query_definition_result,
    assert_rows_equal,
    run_sql_definition,
    write_data_folder,
    write_uncommitted,
)

YEAR_RANGE_ARGS = ["--start", "2025-01-01", "--end", "2025-12-31"]
VIEWS = "stage_meta_ads stage_google_ads stage_orders ad_spend_unioned customer_orders".split()


@pytest.fixture
def warehouse(spark, tmp_path_factory):
    return open_warehouse(spark, "parquet", str(tmp_path_factory.mktemp("warehouse")))


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*args, "--location", warehouse.location])


def get_model_statuses(warehouse):
    results = (
        warehouse.read(ANALYTICS, "model_results")
        .filter("status != 'passed'")
        .collect()
    )
    return {row.model: row.status for row in results}


def test_refresh_after_interrupted_write_accounts_for_every_record(
    spark, run, warehouse, awkward_dir
):
    write_uncommitted(spark.range(3), f"{warehouse.location}/{RAW}/orders/v00000001")
    exit_code = run("refresh", "--data", awkward_dir, *YEAR_RANGE_ARGS)

    assert_rows_equal(
        warehouse.read(ANALYTICS, "channel_daily"),
        run_sql_definition(awkward_dir, "full_refresh"),
    )
    assert exit_code == (1 if get_model_statuses(warehouse) else 0)
    assert warehouse.read(ANALYTICS, "check_results").count() == 22
    assert warehouse.exists(REPORTS, "roas_comparison")
    output_dfs = [
        warehouse.read(RAW, "orders"),
        warehouse.read(QUARANTINE, "orders"),
        warehouse.read(QUARANTINE, "order_export_files").filter("record_number > 0"),
    ]
    exported_count = query_definition_result(
        awkward_dir, "SELECT count(*) FROM export_records", about="export_records"
    )
    assert [(sum(df.count() for df in output_dfs),)] == exported_count


def test_load_is_idempotent(spark, tmp_path, small_dir):
    target_args = [
        "--target",
        "catalog",
        "--location",
        str(tmp_path),
        "--raw-namespace",
        "bronze",
    ]
    for _ in range(2):
        assert main(["load", "--data", small_dir, *YEAR_RANGE_ARGS, *target_args]) == 0
    expected = [
        row[1:]
        for row in run_sql_definition(small_dir, "meta_insights_extract").fetchall()
    ]
    assert_rows_equal(spark.table("bronze.meta_ads_daily").drop(LOADED_AT), expected)
    assert spark.table("bronze.orders").select(LOADED_AT).distinct().count() == 1


def test_failed_strict_load_writes_no_raw_tables(
    run, warehouse, empty_dir, tmp_path, capsys
):
    csv_path = tmp_path / "orders.csv"
    csv_path.write_text(
        "order_id,customer_id,order_date,revenue,utm_source\n1,A,soon,5,fb\n"
    )
    assert (
        run("load", "--data", empty_dir, "--orders-csv", str(csv_path), "--strict") == 1
    )
    assert "record 1: bad_date" in capsys.readouterr().err
    assert not warehouse.exists(RAW, "meta_ads_daily")


def test_load_build_and_report_from_csv(spark, run, warehouse, empty_dir, tmp_path):
    csv_path = tmp_path / "orders.csv"
    csv_path.write_text(
        "order_id,customer_id,order_date,revenue,utm_source\n007,A,1/2/2026,5,fb\n"
    )
    assert run("report") == 1
    assert run("load", "--data", empty_dir, "--orders-csv", str(csv_path)) == 0
    assert run("build") == 0
    assert run("report") == 0
    assert_rows_equal(warehouse.read(REPORTS, "ltv_curve"), [("meta", 0, 5)])
    published_df = spark.sql(
        "SELECT order_id, order_number FROM analytics_customer_orders"
    )
    assert_rows_equal(published_df, [("007", 1)])


@pytest.mark.parametrize("command", ["load", "load-orders"])
def test_load_accepts_any_file_name_and_preserves_orders_on_missing_or_invalid_input(
    run, warehouse, empty_dir, tmp_path, command
):
    def run_load(path, *flags):
        command_args = (
            ["--data", empty_dir, "--orders-csv"] if command == "load" else []
        )
        return run(command, *command_args, str(path), *flags)

    csv_path = tmp_path / "o.txt"
    landing_dir = tmp_path / "drop"
    csv_path.write_text(
        "order_id,customer_id,order_date,revenue,utm_source\n007,A,1/2/2026,5,fb\n"
    )
    assert run_load(csv_path, "--strict") == 0
    assert run_load(landing_dir) == 1
    landing_dir.mkdir()
    assert run_load(landing_dir) == 1
    (landing_dir / "zero.csv").touch()
    assert run_load(landing_dir, "--strict") == 1
    stored_df = warehouse.read(RAW, "orders")
    assert_rows_equal(stored_df.drop(LOADED_AT), [("007", "A", "2026-01-02", 5, "fb")])


def test_ledger_accounts_for_every_record_and_file(run, warehouse, tmp_path):
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "_zero").touch()
    (tmp_path / "a").write_text(
        "order_id,customer_id,order_date,revenue,utm_source\n1,A,1/2/2026,5,\n\n2,B,soon,6,fb\n"
    )
    for _ in range(2):
        assert run("load-orders", str(tmp_path)) == 0
    assert_rows_equal(
        warehouse.read(RAW, "orders_ledger"),
        [
            ("a", 1, None, "1", "A", "2026-01-02", 5, None),
            ("a", 2, "bad_date", *[None] * 5),
            ("old/_zero", 0, "missing_columns", *[None] * 5),
        ],
    )
    assert warehouse.read(RAW, "orders").count() == 1


def test_refresh_writes_only_within_date_range_and_cleans_up_scratch_files(
    spark, run, awkward_dir, tmp_path, monkeypatch
):
    written_dates = set()
    original_write = scratch._written

    def spy_write(df, output_dir):
        stored_df = original_write(df, output_dir)
        if {"date_start", "reason"} <= set(stored_df.columns):
            written_dates.update(
                row.date_start for row in stored_df.filter("reason IS NULL").collect()
            )
        return stored_df

    monkeypatch.setattr(scratch, "_written", spy_write)
    monkeypatch.setattr(scratch, "scratch_root", lambda _: str(tmp_path))
    run(
        "refresh", "--data", awkward_dir, "--start", "2025-10-01", "--end", "2025-10-31"
    )
    assert {day[:7] for day in written_dates} == {"2025-10"}
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_published_views_are_permanent_and_reflect_later_loads(
    spark, example_dir, tmp_path
):
    models.warehouse_catalog(
        spark, example_dir, "landed", "published", str(tmp_path / "tables")
    )
    csv_path = tmp_path / "orders.csv"
    csv_path.write_text(
        "order_id,customer_id,order_date,revenue,utm_source\n007,Z,1/2/2026,5,fb\n"
    )
    target_args = ["--target", "catalog", "--raw-namespace", "landed"]
    assert main(["load-orders", str(csv_path), *target_args]) == 0

    new_session = spark.newSession()
    table_types = [
        table.tableType for table in new_session.catalog.listTables("published")
    ]
    assert sorted(table_types) == ["EXTERNAL"] * 4 + ["VIEW"] * 5
    customer_orders_df = new_session.sql(
        "SELECT order_id, acquisition_channel FROM published.customer_orders"
    )
    assert_rows_equal(customer_orders_df, [("007", "meta")])
    assert_rows_equal(
        new_session.table("published.cohort_ltv"),
        run_sql_definition(example_dir, "cohort_ltv"),
    )


def test_query_saves_mart_or_model_to_configured_location(
    run, warehouse, example_dir, tmp_path
):
    assert run("run", "customer_lifetime", "--data", example_dir) == 0
    assert warehouse.read(ANALYTICS, "customer_lifetime").count() == 5
    for query in (
        "repeat_purchase_propensity",
        "customer_value_prediction",
        "customer_segments",
    ):
        model_path = tmp_path / query
        for _ in range(2):
            assert (
                main(
                    [
                        "run",
                        query,
                        "--data",
                        example_dir,
                        "--model-path",
                        str(model_path),
                    ]
                )
                == 0
            )
        assert len(list(model_path.iterdir())) == 2


def test_failed_check_leaves_downstream_marts_unchanged(
    run, warehouse, example_dir, tmp_path, capsys
):
    assert run("build", "--data", example_dir) == 0
    tables_with_duplicates = example.build_raw_tables(
        meta=example.META_ROWS * 2, orders=example.ORDER_ROWS[:1]
    )
    assert (
        run("build", "--data", write_data_folder(tmp_path, tables_with_duplicates)) == 1
    )

    assert (
        "stage_meta_ads: unique(campaign_day_id) has 3 failures"
        in capsys.readouterr().err
    )
    skipped = dict.fromkeys(
        ["ad_spend_unioned", "channel_daily", "blended_daily"], "skipped"
    )
    assert get_model_statuses(warehouse) == {"stage_meta_ads": "failed", **skipped}
    assert_rows_equal(
        warehouse.read(ANALYTICS, "channel_daily"),
        run_sql_definition(example_dir, "channel_daily"),
    )
    assert warehouse.read(ANALYTICS, "cohort_ltv").count() == 1


def test_build_with_quarantine_succeeds_and_records_rejection_reasons(
    spark, run, warehouse, example_dir, tmp_path
):
    invalid_rows = [
        example.ORDER_ROWS[0],
        (None, "A", "2026-01-01", 1.0, ""),
        ("99", "A", "NaT", 1.0, ""),
    ]
    data_dir = write_data_folder(
        tmp_path, example.build_raw_tables(orders=example.ORDER_ROWS + invalid_rows)
    )
    assert run("build", "--data", data_dir, "--quarantine") == 0

    expected_reasons = [
        ("1", "superseded"),
        (None, "missing_order_id"),
        ("99", "missing_order_date"),
    ]
    assert_rows_equal(
        warehouse.read(QUARANTINE, "stage_orders").select("order_id", "reason"),
        expected_reasons,
    )
    assert_rows_equal(
        warehouse.read(ANALYTICS, "cohort_ltv"),
        run_sql_definition(example_dir, "cohort_ltv"),
    )
    assert read_table(spark, data_dir, "shop_orders").count() == 12


def test_cli_lists_queries_and_writes_query_output(
    spark, example_dir, tmp_path, capsys
):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(named_queries())
    output_path = str(tmp_path / "result")
    assert (
        main(["run", "first_orders", "--data", example_dir, "--output", output_path])
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(output_path), run_sql_definition(example_dir, "first_orders")
    )


def test_cli_rejects_unsupported_query_option(example_dir, capsys):
    assert main(["run", "stage_orders", "--data", example_dir, *YEAR_RANGE_ARGS]) == 1
    assert "stage_orders takes no window" in capsys.readouterr().err

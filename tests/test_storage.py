"""Tests for table storage: commit semantics, idempotent reruns and incomplete writes."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from spendtrace.functions.columns import exprs
from spendtrace.session import shuffle_partitions, create_literal_df
from spendtrace.storage.batch_table import AppendTable, BatchTable
from spendtrace.storage.dated_table import DatedTable
from spendtrace.storage.scratch import CHECKPOINT_SETTING, materialize, scratch_root
from spendtrace.storage.warehouse import TARGETS, open_warehouse
from tests.support import assert_rows_equal, write_uncommitted

SCHEMA = "key string, value bigint"


@pytest.fixture
def frame(spark):
    return lambda *rows: create_literal_df(spark, rows, SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return BatchTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=2)


def add_values(rows, **aggregates):
    return rows.groupBy("key").agg(*exprs(value="sum(value)", **aggregates))


def test_batch_writes_are_idempotent_and_earlier_versions_stay_readable(keyed, frame):
    keyed.replace(0, frame(("a", 1), ("b", 1), (None, 1)))
    for _ in range(2):
        keyed.merge(1, frame(("a", 2), ("a", 3), ("c", 1), (None, 1)), add_values)
        keyed.upsert(2, frame(), withdrawn=frame(("b", 1)))
    keyed.replace(0, frame())
    assert_rows_equal(keyed.read(), [("a", 6), ("c", 1), (None, 2)])
    assert_rows_equal(keyed.read(as_of=0), [("a", 1), ("b", 1), (None, 1)])
    assert_rows_equal(keyed.changes(1).filter("key < 'c'"), [("a", 1, -1), ("a", 6, 1)])
    assert_rows_equal(keyed.changes(2), [("b", 1, -1)])


def test_merge_writes_only_changed_rows(keyed, frame):
    keyed.replace(0, frame(("a", 1), ("b", 1), ("c", None)))
    keyed.merge(1, frame(("a", 0), ("b", 1), ("c", None), (None, None)), add_values)
    assert_rows_equal(keyed.changes(1), [("b", 1, -1), ("b", 2, 1), (None, None, 1)])


def test_lookup_by_value_ignores_superseded_rows(keyed, frame):
    keyed.replace(0, frame(("a", 1), ("b", 1), ("c", 2)))
    keyed.merge(1, frame(("a", 1), ("c", -1)), add_values)
    assert_rows_equal(
        keyed.lookup(frame((None, 1)).select("value"), as_of=1), [("b", 1), ("c", 1)]
    )


def test_uncommitted_batch_is_ignored_and_retry_writes_to_new_folder(
    keyed, frame, tmp_path
):
    write_uncommitted(frame(("stale", 9)), tmp_path / "0000000001.changes" / "stopped")
    assert keyed.read().isEmpty()
    keyed.upsert(1, frame(("a", 1)))
    assert_rows_equal(keyed.read(), [("a", 1)])
    assert len(list(tmp_path.glob("0000000001.changes/*"))) == 2


def test_compaction_preserves_rows_and_expires_old_folders(keyed, frame):
    for batch_id in range(1, 5):
        keyed.merge(batch_id, frame(("a", 1), (str(batch_id), 1)), add_values)
    assert_rows_equal(keyed.read(), [("a", 4), ("1", 1), ("2", 1), ("3", 1), ("4", 1)])
    expired = [Path(folder).parent.name for folder in keyed.expired_folders()]
    assert expired == [f"000000000{batch_id}.changes" for batch_id in (1, 2, 3)]
    assert not {Path(file).parents[1].name for file in keyed.read().inputFiles()} & set(
        expired
    )


def test_small_merge_prunes_partitions_by_key(spark, frame, tmp_path, capsys):
    BatchTable(spark, str(tmp_path), SCHEMA, ["key"], buckets=8).replace(
        0, frame(*((str(i), 1) for i in range(200)))
    )
    # A later run may configure a different bucket count, but must use the stored layout.
    reopened = BatchTable(spark, str(tmp_path), SCHEMA, ["key"], buckets=3)
    reopened.lookup(frame(("7", 0)).select("key"), as_of=0).explain("formatted")
    (bucket,) = re.findall(
        r"PartitionFilters: .*key_bucket#\d+ = (\d)", capsys.readouterr().out
    )

    pruned_files = [
        file for file in tmp_path.rglob("*.parquet") if file.parent.name[-1] != bucket
    ]
    assert len(pruned_files) == 7
    for file in pruned_files:
        # Corrupt the pruned files so the merge fails if it reads any of them.
        file.write_bytes(b"unreadable")
    reopened.merge(1, frame(("7", 2)), add_values)
    assert_rows_equal(reopened.changes(1), [("7", 1, -1), ("7", 3, 1)])


def test_large_snapshot_has_one_bucket_per_shuffle_partition(spark, tmp_path):
    df = materialize(
        spark.range(200_000).selectExpr("sha2(string(id), 512) key", "id value")
    )
    large_table = BatchTable(spark, str(tmp_path), SCHEMA, ["key"], buckets=2)
    large_table.replace(0, add_values(df))
    assert len(list(tmp_path.rglob("*.parquet"))) == shuffle_partitions(spark)
    expected_df = df.filter("value < 50")
    assert_rows_equal(
        large_table.lookup(expected_df.select("key"), as_of=0), expected_df
    )


def test_append_is_idempotent_per_batch(spark, frame, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), SCHEMA)
    write_uncommitted(frame(("stale", 9)), tmp_path / "0000000002" / "stopped")
    assert append_table.read().isEmpty()
    for batch_id in (1, 1, 2):
        append_table.append(batch_id, frame(("a", batch_id)))
    assert_rows_equal(append_table.read(), [("a", 1), ("a", 2)])


def test_replace_days_preserves_other_dates_and_existing_files(spark, tmp_path):
    schema = "day date, value int"
    days = [
        date(2025, 1, 14),
        date(2025, 1, 15),
        date(2025, 2, 10),
        date(2025, 3, 2),
        None,
    ]
    table = DatedTable(spark, str(tmp_path), schema, "day")
    table.replace(create_literal_df(spark, [(day, 0) for day in days], schema))
    mtimes = {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")}

    updates_df = create_literal_df(
        spark, [(date(2025, 3, 1), 1), (date(2025, 3, 2), 1)], schema
    )
    for _ in range(2):
        table.replace_days(date(2025, 1, 15), date(2025, 3, 1), updates_df)
    assert_rows_equal(
        table.read(), [(days[0], 0), (date(2025, 3, 1), 1), (days[3], 0), (None, 0)]
    )
    assert mtimes == {file: file.stat().st_mtime_ns for file in mtimes}


@pytest.mark.parametrize("target", TARGETS)
def test_warehouse_replace_overwrites_entire_table(spark, frame, tmp_path, target):
    warehouse = open_warehouse(spark, target, str(tmp_path))
    write_uncommitted(frame(("stale", 9)), tmp_path / "landing" / "items" / "v00000001")
    assert not warehouse.exists("landing", "items")
    for value in (1, 2):
        warehouse.replace("landing", "items", frame(("a", value)))
    assert warehouse.exists("landing", "items")
    assert_rows_equal(warehouse.read("landing", "items"), [("a", 2)])


@pytest.mark.parametrize("target", TARGETS)
def test_failed_write_preserves_previous_version(spark, frame, tmp_path, target):
    warehouse = open_warehouse(spark, target, str(tmp_path))
    warehouse.replace("fragile", "items", frame(("a", 1)))
    failing_df = spark.range(0, 40, 1, 8).selectExpr(
        "string(id) AS key",
        "if(id = 39, raise_error('failed by the test'), id) AS value",
    )
    with pytest.raises(PySparkException, match="failed by the test"):
        warehouse.replace("fragile", "items", failing_df)
    assert_rows_equal(
        open_warehouse(spark, target, str(tmp_path)).read("fragile", "items"),
        [("a", 1)],
    )


@pytest.mark.parametrize("target", TARGETS)
def test_table_supports_self_overwrite_with_schema_change(
    spark, frame, tmp_path, target
):
    warehouse = open_warehouse(spark, target, str(tmp_path))
    warehouse.replace("growing", "items", frame(("a", 1)))
    for projection in (["key", "value + 1 AS value"], ["*", "true AS added"]):
        warehouse.replace(
            "growing",
            "items",
            warehouse.read("growing", "items").selectExpr(projection),
        )
    assert_rows_equal(warehouse.read("growing", "items"), [("a", 2, True)])
    (expired,) = warehouse.expired_folders("growing")
    assert "/items/v00000001" in expired


def test_warehouse_rejects_unknown_targets_and_path_traversal(spark, frame, tmp_path):
    with pytest.raises(ValueError, match="'tape' is not one of"):
        open_warehouse(spark, "tape", str(tmp_path))
    with pytest.raises(ValueError, match="Not a valid"):
        open_warehouse(spark, "parquet", str(tmp_path)).replace("..", "items", frame())


def test_materialize_writes_to_configured_checkpoint_dir(spark, frame):
    (file,) = materialize(frame(("a", 1))).inputFiles()
    assert spark.conf.get(CHECKPOINT_SETTING) in file


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))

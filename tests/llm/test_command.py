"""Tests for the corpus operators' CLI."""

from spendtrace.llm import queries
from spendtrace.llm.__main__ import main
from tests.support import assert_rows_equal


def test_runs_named_query_and_writes_output(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(["secret_findings", "--data", small_dir, "--output", output_path])
    assert_rows_equal(
        spark.read.parquet(output_path), queries.secret_findings(spark, small_dir)
    )

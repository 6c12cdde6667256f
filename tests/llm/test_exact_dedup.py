"""Tests for exact deduplication against reference SQL, across heavy-hitter thresholds."""

import random
from collections import Counter
from itertools import batched

import pytest

from spendtrace.llm import definitions, exact_dedup, queries
from spendtrace.session import create_literal_df
from tests.llm.support import (
    query_table,
    write_corpus_folder,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, assert_tables_equal

DUPLICATE_ROWS = [(100 + n, "Hot COPY" if n % 2 else "hot copy") for n in range(40)]
ROWS = [
    *make_edge_case_rows(),
    *DUPLICATE_ROWS,
    DUPLICATE_ROWS[-1],
    (200, "É"),
    (201, "é"),
    (202, "hot copy "),
]


def test_query_matches_reference_sql(spark, medium_dir):
    expected = query_table(medium_dir, "documents", definitions.EXACT_DUPLICATES_SQL)
    assert_tables_equal(queries.exact_copies(spark, medium_dir), expected)


@pytest.mark.parametrize("counters", [1, 4, 1000])
def test_edge_case_rows_deduplicate_to_one_row_per_text(
    hostile_session, tmp_path, counters
):
    docs = with_conflicting_columns(create_documents_df(hostile_session, ROWS))
    data_dir = write_corpus_folder(tmp_path, documents=docs)
    expected = query_table(data_dir, "documents", definitions.EXACT_DUPLICATES_SQL)
    actual_df = exact_dedup.find_exact_duplicates(docs, counters)
    assert_rows_equal(
        actual_df.selectExpr("* EXCEPT (digest)", "lower(hex(digest))"), expected
    )
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs, counters)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"), expected.filter("kept").select("doc_id")
    )


def test_misra_gries_bounds_summary_size_and_undercount():
    rng = random.Random(0)
    items = [int(rng.paretovariate(0.5)) for _ in range(5000)]
    summary = exact_dedup.misra_gries(batched(items, 100), 9)
    assert len(summary) <= 9
    assert all(
        0 <= count - summary[item] <= 500 for item, count in Counter(items).items()
    )


def test_finds_only_digests_above_frequency_threshold(spark):
    digests = [b"third"] * 333 + [b"above"] * 101 + [b"level"] * 100
    digests += [b"%d" % n for n in range(466)]
    digests_df = create_literal_df(
        spark, enumerate(digests), "claim long, digest binary"
    ).repartition(7)
    assert_rows_equal(
        exact_dedup.find_frequent_digests(digests_df, 9),
        [(b"third", 333, 332), (b"above", 101, 433)],
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_exact_duplicates(create_documents_df(spark, [])).isEmpty()
    assert exact_dedup.drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()

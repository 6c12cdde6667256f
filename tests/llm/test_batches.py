"""Tests for applying Arrow functions to slices of a text batch."""

import pyarrow as pa
import pyarrow.compute as pc

from spendtrace.llm.batches import map_texts
from tests.llm.support import create_documents_df, make_edge_case_rows
from tests.support import assert_rows_equal


def test_batch_slicing_preserves_row_alignment(spark):
    docs = create_documents_df(spark, make_edge_case_rows(500), partitions=1)
    lengths = map_texts(
        "text", lambda texts: pc.utf8_length(texts), "long", bytes_at_once=100
    )
    expected = [(doc_id, len(text or "")) for doc_id, text in make_edge_case_rows(500)]
    assert_rows_equal(docs.select("doc_id", lengths), expected)

    slice_sizes = map_texts(
        "text", lambda t: pa.repeat(len(t), len(t)), "long", bytes_at_once=100
    )
    assert max(size for (size,) in docs.select(slice_sizes).collect()) < len(expected)

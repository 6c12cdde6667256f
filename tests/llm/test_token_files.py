"""Tests for the token file separator scan, compared with a sequential reference implementation."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException

from spendtrace.llm import token_files
from spendtrace.llm.token_files import count_tokens, list_token_files
from spendtrace.session import create_literal_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal

SEPARATOR = 0x0101
LISTING_SCHEMA = "path string, size long"
FILES = {
    # The separator's byte pattern also occurs across the boundary between two other token IDs.
    "random.bin": np.random.default_rng(0)
    .choice([SEPARATOR, 1, 256, 7, 9], 900)
    .tolist(),
    "deep/long 100%.bin": [5] * 700 + [SEPARATOR] + [5] * 15 + [SEPARATOR],
    "only separators": [SEPARATOR] * 20,
    "open": [5] * 32,
    "empty": [],
}


def reference_document_offsets(file_name, token_ids):
    doc_index = start = 0
    for offset, token_id in enumerate(token_ids):
        if token_id == SEPARATOR:
            yield file_name, doc_index, start, offset - start, True
            doc_index, start = doc_index + 1, offset + 1
    if start < len(token_ids):
        yield file_name, doc_index, start, len(token_ids) - start, False


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), (">u4", 16), ("<u2", 10**6)]
)
def test_count_tokens_handles_documents_spanning_blocks(
    hostile_session, tmp_path, monkeypatch, id_type, block_tokens
):
    monkeypatch.setattr(token_files, "BLOCKS_PER_STRETCH", 5)
    (tmp_path / "deep").mkdir()
    for name, token_ids in FILES.items():
        np.array(token_ids, id_type).tofile(tmp_path / name)
    listing_df = list_token_files(hostile_session, str(tmp_path))
    nulls_df = create_literal_df(
        hostile_session, [(None, 8), ("/nowhere", None)], LISTING_SCHEMA
    )
    files_df = with_conflicting_columns(listing_df.union(listing_df).union(nulls_df))
    token_counts = count_tokens(files_df, SEPARATOR, id_type, block_tokens).collect()
    assert_rows_equal(
        [(Path(path).name, *rest) for path, *rest in token_counts],
        [
            row
            for name, token_ids in FILES.items()
            for row in reference_document_offsets(Path(name).name, token_ids)
        ],
    )


@pytest.mark.parametrize("listed_size", [3, 8])
def test_count_tokens_raises_on_truncated_file(spark, tmp_path, listed_size):
    (tmp_path / "cut").write_bytes(b"abc")
    files_df = create_literal_df(
        spark, [(str(tmp_path / "cut"), listed_size)], LISTING_SCHEMA
    )
    with pytest.raises(PythonException, match="is cut off"):
        count_tokens(files_df, SEPARATOR)


def test_count_tokens_returns_no_rows_for_empty_listing(spark):
    assert count_tokens(
        create_literal_df(spark, [], LISTING_SCHEMA), SEPARATOR
    ).isEmpty()

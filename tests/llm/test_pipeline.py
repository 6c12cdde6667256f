"""End-to-end tests for the corpus pipeline. The credential used here is fake."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from spendtrace.llm.queries import PACKING_TOKENIZER
from spendtrace.llm.tables import get_tokenizer_path
from spendtrace.storage.scratch import materialize
from tests.llm.support import (
    write_corpus_folder,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate(["en", "de", "fr"] * 5)
    ]
    clean_rows += [
        (None, generate_text(20), None),
        (21, generate_text(21, 70_000), "en"),
        (23, generate_text(22), "en"),
    ]
    secret_row = (
        30,
        f"{generate_text(30)} password=hunter2hunter2 {generate_text(31)}",
        "en",
    )
    dropped_by_stage = [
        [(40, None, "en"), (41, "", None), (42, "12 345", "de")],
        [(22, generate_text(22).upper(), "en"), clean_rows[0]],
        [(24, f"{generate_text(21, 70_000)} And one more line.", "en")],
    ]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*clean_rows, secret_row, *sum(dropped_by_stage, [])]
        )
    )
    stages = [stage for _, stage in corpus_pipeline.PIPELINE_STAGES]
    for stage_number, stage in enumerate(stages[:3], start=1):
        filtered_df = materialize(stage(spark, docs, "unused"))
        assert filtered_df.dtypes == docs.dtypes
        assert_rows_equal(
            filtered_df.select("doc_id", "text", "lang"),
            [*clean_rows, secret_row, *sum(dropped_by_stage[stage_number:], [])],
        )
        docs = filtered_df

    redacted_df = materialize(stages[3](spark, docs, ""))
    expected_text = f"{generate_text(30)} [REDACTED] {generate_text(31)}"
    assert redacted_df.dtypes == docs.dtypes
    changed_df = redacted_df.exceptAll(docs).select("doc_id", "text", "n_chars")
    assert_rows_equal(changed_df, [(30, expected_text, len(expected_text))])

    chunks_by_doc_id = {
        chunk.doc_id: chunk for chunk in stages[4](spark, redacted_df, "").collect()
    }
    assert set(chunks_by_doc_id) == {row[0] for row in [*clean_rows, secret_row]}
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    assert np.frombuffer(chunks_by_doc_id[30].ids, "<u4").tolist() == [
        *tokenizer.encode(expected_text).ids,
        1,
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    data_dir = write_corpus_folder(tmp_path, documents=create_documents_df(spark, []))
    assert corpus_pipeline.run(spark, data_dir).isEmpty()

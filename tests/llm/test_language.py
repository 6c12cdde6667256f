"""Tests for language identification, including accuracy on held-out texts."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from spendtrace.llm import language, queries
from spendtrace.llm.columns import in_fold
from spendtrace.llm.tables import read_table
from tests.llm.support import (
    SYLLABLES,
    write_corpus_folder,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, evaluate_expression


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, lang), lang) for lang in SYLLABLES for n in range(20)
    ]
    invalid_rows = [(None, None, "xx"), (1, "123", "yy"), (2, generate_text(0), None)]
    return language.fit_language_model(
        create_documents_df(spark, rows + rows[:1] * 50 + invalid_rows)
    )


def predict_languages(spark, model, texts):
    return evaluate_expression(
        spark, language.predict_language("x", model), "string", texts
    )


def test_predicts_held_out_languages_accurately(spark, medium_dir):
    true_labels = dict(read_stored_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, medium_dir).collect()
    assert len(rows) == len(true_labels)
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    corrupted_lang = when(in_fold("doc_id", 4, 2), "zz").otherwise(col("lang"))
    relabelled_df = read_table(spark, small_dir, "documents").withColumn(
        "lang", corrupted_lang
    )
    assert_rows_equal(
        queries.document_languages(
            spark, write_corpus_folder(tmp_path, documents=relabelled_df)
        ),
        queries.document_languages(spark, small_dir),
    )


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decoding_corrects_single_bit_errors(languages):
    codewords = language.make_codewords(languages)
    num_bits = codewords.shape[1]
    assert min((a != b).sum() for a, b in combinations(codewords, 2)) > num_bits / 2
    assert (abs(codewords.sum(axis=0)) < languages).all()
    decoder = language.LanguageModel(
        [], codewords, None, np.full(codewords.shape, 1 / num_bits)
    )
    for flip_mask in 1 - 2 * np.eye(num_bits):
        decoded = decoder.probabilities(codewords * flip_mask).argmax(axis=1)
        assert decoded.tolist() == [*range(languages)]


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    mostly_german = generate_text(1, 9000) + generate_text(2, 60_000, "de")
    predictions = predict_languages(
        spark,
        model,
        [None, "", "12 !? 😀", mostly_german, generate_text(3, 9, "ru").upper()],
    )
    assert [prediction["lang"] for prediction in predictions] == [
        "und",
        "und",
        "und",
        "de",
        "ru",
    ]
    assert [prediction["score"] > 0.9 for prediction in predictions] == [False] * 3 + [
        True
    ] * 2


def test_filter_drops_only_unidentified_texts(spark, model):
    identified_rows = [row for row in make_edge_case_rows() if len(row[1] or "") > 100]
    unidentified_rows = [
        (60, None),
        (61, "..."),
        (62, "ภาษาไทยเป็นภาษาที่ไม่เคยเรียน" * 5),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, identified_rows + unidentified_rows)
    )
    filtered_df = language.drop_unidentified(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), identified_rows)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "abc", "en")], ("en", 1))]
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    (prediction,) = predict_languages(
        spark, language.fit_language_model(create_documents_df(spark, rows)), ["word"]
    )
    assert tuple(prediction.values()) == (*expected, False)


def test_raises_when_max_languages_is_exceeded(spark):
    docs = create_documents_df(spark, [(1, "a", "en"), (2, "b", "de")])
    with pytest.raises(ValueError, match="more than 1 languages"):
        language.fit_language_model(docs, max_languages=1)

"""Tests for span redaction, compared with plain string slicing."""

import pytest
from pyspark.sql.functions import col

from spendtrace.llm.spans import redact
from spendtrace.session import create_literal_df

SCHEMA = "text string, spans array<struct<start: int, end: int>>"


def redact_text(spark, text, spans):
    df = create_literal_df(spark, [(text, spans)], SCHEMA).repartition(1)
    return df.select(redact(col("text"), col("spans"), "#")).first()[0]


@pytest.mark.parametrize(
    ("text", "spans", "expected"),
    [
        ("\ufeffa😀bc\ufeff\ufffeé\0", [(3, 5)], "\ufeffa😀#\ufeff\ufffeé\0"),
        ("abcdefgh", [(6, 8), (0, 4), (1, 2), (3, 5)], "#f#"),
        ("abcd", [(0, 2), (2, 4)], "##"),
        ("abcd", None, "abcd"),
        (None, [], None),
    ],
    ids=["odd characters", "overlaps", "neighbours", "null spans", "null text"],
)
def test_redact_replaces_only_given_spans(spark, text, spans, expected):
    assert redact_text(spark, text, spans) == expected


def test_redact_replaces_all_spans_in_long_text(spark):
    line, num_lines = "é" * 195 + "12345", 20_000
    spans = [(200 * n + 195, 200 * n + 200) for n in range(num_lines)]
    assert redact_text(spark, line * num_lines, spans) == ("é" * 195 + "#") * num_lines

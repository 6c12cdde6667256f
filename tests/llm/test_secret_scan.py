"""Tests for secret scanning. All credentials are fake."""

import random
import re
import string
from hashlib import sha256

import pytest

from spendtrace.llm import queries
from spendtrace.llm.secret_scan import SecretScanner, redact_secrets
from tests.llm.support import (
    write_corpus_folder,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_TYPES = ["assign", "access", "hex"]


def reference_base_spans(text):
    matches = [
        [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.ASCII | re.IGNORECASE)
            if len(m[2]) >= 6
        ],
        [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    ]
    sorted_spans = sorted(
        (m.start(), kind, m.end()) for kind in range(3) for m in matches[kind]
    )
    return list(map(len, matches)), [
        f"{SECRET_TYPES[kind]}:{start}:{end}" for start, kind, end in sorted_spans
    ]


def test_base_spans_match_reference_regexes(spark, medium_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"=:\"' \né😀",
        "PassWord",
        "token",
        "apikey",
        "to\N{KELVIN SIGN}en",
        "AKIA",
        "abcde",
    ]
    fragments += ["0123456789ab", "ABCD1234", "Secret = ", "api_key:"]
    fuzz_rows = [(n, "".join(rng.choices(fragments, k=30))) for n in range(500)]
    rows = [
        *make_edge_case_rows(),
        *fuzz_rows,
        *read_stored_rows(medium_dir, "documents", "doc_id", "text"),
    ]
    rows.append((7, "f" * 10**6 + " token=abcdef" * 20_000))
    expected = []
    for doc_id, text in rows:
        counts, spans = reference_base_spans(text or "")
        expected.append(
            (doc_id, *counts, sha256(",".join(spans).encode()).hexdigest(), spans)
        )
    data_dir = write_corpus_folder(tmp_path, documents=create_documents_df(spark, rows))
    findings_df = queries.secret_findings(spark, data_dir)
    base_spans_expr = (
        "filter(split(spans, ','), span -> span RLIKE '^(assign|access|hex)')"
    )
    assert_rows_equal(
        findings_df.selectExpr("* EXCEPT (spans)", base_spans_expr), expected
    )


@pytest.mark.parametrize(
    "line",
    ["Authorization: Bearer {}", "signing_key = '{}'", "postgres://shop:{}@db.example"],
)
def test_flags_random_strings_in_sensitive_contexts_as_novel(line):
    rng = random.Random(0)
    scanner = SecretScanner()
    num_detected = 0
    for trial in range(100):
        key = "".join(rng.choices(string.ascii_letters + string.digits, k=20 + trial))
        text = f"{generate_text(trial, trial)}\n{line.format(key)}\nAgain: {key}"
        num_detected += scanner.scan(text) == [
            ("novel", text.index(key), text.index(key) + len(key))
        ]
    assert num_detected >= 97


@pytest.mark.parametrize(
    "text",
    [
        "the key is getAuthenticationToken2",
        "Bearer YourAccessTokenHere",
        "session key 1234567890abcdefghijk",
        "class Zq8WxVb3KjTy7Handler: pass\nsigning_key = Zq8WxVb3KjTy7Factory",
        "The build Zq8WxVb3KjTy7mPd0LsR4 follows no sensitive word.",
        "A key\nZq8WxVb3KjTy7mPd0LsR4 on the next line",
    ],
)
def test_ignores_identifiers_placeholders_and_strings_without_sensitive_context(text):
    assert SecretScanner().scan(text) == []


def test_redaction_replaces_overlapping_spans_and_preserves_other_rows(spark):
    secret_row = (
        60,
        f"é😀 token={'ab12' * 8} and Bearer Zq8WxVb3KjTy7mPd0LsR4, AKIA{'X' * 16}",
    )
    docs = with_conflicting_columns(
        create_documents_df(spark, [*make_edge_case_rows(), secret_row])
    )
    redacted_df = redact_secrets(docs, "#")
    assert redacted_df.columns == docs.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [*make_edge_case_rows(), (60, "é😀 # and Bearer #, #")],
    )
    assert redact_secrets(create_documents_df(spark, [])).isEmpty()

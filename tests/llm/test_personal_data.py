"""Tests for PII detection. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

from pyspark.sql.functions import col, size

from spendtrace.llm import queries
from spendtrace.llm.personal_data import find_pii_spans
from spendtrace.llm.spans import redact
from tests.llm.support import (
    write_corpus_folder,
    create_documents_df,
    make_edge_case_rows,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, evaluate_expression


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    reversed_digits = extract_digits(text)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    return (
        16 <= len(reversed_digits) <= 19
        and (sum(reversed_digits[::2]) + sum(doubled)) % 10 == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_findings(doc_id, text):
    spans_by_kind = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
    ]
    spans = [span for kind_spans in spans_by_kind for span in kind_spans]
    return (
        doc_id,
        *map(len, spans_by_kind),
        sha256(",".join(spans).encode()).hexdigest(),
        spans,
    )


def test_base_spans_match_reference_regexes(spark, medium_dir, tmp_path, capsys):
    rng = random.Random(0)
    fragments = [
        *"@@..+-  ()_%é😀٣\na1",
        "255.",
        "256",
        "0007.",
        "1.2.",
        "b.c",
        "+1 ",
        "4111 1111 ",
    ]
    fragments += ["1111-1111", "4111111111111111", "x@y.z"]
    fuzz_rows = [(n, "".join(rng.choices(fragments, k=25))) for n in range(2000)]
    rows = [
        *make_edge_case_rows(),
        *fuzz_rows,
        *read_stored_rows(medium_dir, "documents", "doc_id", "text"),
    ]
    data_dir = write_corpus_folder(
        tmp_path, documents=with_conflicting_columns(create_documents_df(spark, rows))
    )
    findings_df = queries.personal_data_findings(spark, data_dir)
    base_spans_expr = (
        "filter(split(spans, ','), span -> span RLIKE '^(email|ip|card|phone)')"
    )
    assert_rows_equal(
        findings_df.selectExpr("* EXCEPT (spans)", base_spans_expr),
        [reference_findings(*row) for row in rows],
    )
    findings_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_checksums_and_context_words_determine_matches_and_scores(spark):
    cases = {
        "Pay to GB82 WEST 1234 5698 7654 32.": [("iban", 0.8)],
        "IBAN GB82WEST12345698765432": [("iban", 1.0)],
        "IBAN GB83WEST12345698765432": [],
        "My Amex is 3782 822463 10005": [("short_card", 0.7)],
        "My Amex is 3782 822463 10006": [],
        "It came to 378282246310005": [],
        "123-45-6789 is her SSN": [("ssn", 0.7)],
        "SSN 000-45-6789": [],
        "Call (202) 555-0142": [("local_phone", 0.6)],
        "Call about order 202-555-0142": [],
        "Call +1 (202) 555-0142": [("phone", 0.9)],
        "Server 192.0.2.1": [("ip", 0.9)],
        "Version 1.2.3.4": [("ip", 0.3)],
    }
    actual = evaluate_expression(spark, find_pii_spans("x"), "string", cases)
    assert [[(s["kind"], s["score"]) for s in spans] for spans in actual] == list(
        cases.values()
    )


def test_handles_long_runs_and_many_spans_without_stack_overflow_or_hang(spark):
    long_runs = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "+1" + " " * 300_000,
    ]
    texts = [*long_runs, "a@b" + ".c" * 150_000, "é a@b.cd " * 20_000]
    span_counts = evaluate_expression(spark, size(find_pii_spans("x")), "string", texts)
    assert span_counts == [0, 0, 0, 0, 1, 20_000]


def test_redaction_merges_overlapping_spans(spark):
    texts = ["😀 a@1.2.3.4 or +1 202 555 0142", "a@b.cd", "nothing", "", None]
    redacted = evaluate_expression(
        spark, redact(col("x"), find_pii_spans("x"), "#"), "string", texts
    )
    assert redacted == ["😀 # or #", "#", "nothing", "", None]


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_corpus_folder(tmp_path, documents=create_documents_df(spark, []))
    assert queries.personal_data_findings(spark, data_dir).isEmpty()

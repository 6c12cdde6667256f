"""Detect credentials in text using known patterns and a compression-based novelty score.

Three regexes match the base kinds `assign`, `access` and `hex`. In addition, any long string shortly
after a sensitive keyword is a candidate. Zstandard, using a dictionary of identifiers, compresses
the surrounding text with and without the candidate. Identifiers and words match the dictionary or
their context and add few bytes. A string that adds nearly a byte per character is marked `novel`.

Each text is scanned independently, without a shuffle. Null or empty text has no spans.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from spendtrace.llm.batches import map_texts
from spendtrace.llm.columns import unique_column_name
from spendtrace.llm.spans import PLACEHOLDER, redact

Span = tuple[str, int, int]

# (kind, pattern, minimum length of the last capture group, or of the whole match if there is none)
BASE_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 20),
    ("hex", r"[0-9a-f]{24,}", 24),
)
BASE_KINDS = tuple(kind for kind, _, _ in BASE_PATTERNS)
NOVEL_KIND = "novel"

# Matches a keyword or URL username that may precede a credential. Includes all `assign` keywords.
SENSITIVE_KEYWORD_PATTERN = (
    r"passw(?:or)?d|passphrase|pwd|secret|token|key|credential|authorization|auth\b|bearer"
    r"|signature|session|cookie|://[\w.-]{1,64}:"
)
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
# Single-case words and plain numbers are excluded from the candidates.
PLAIN_TEXT_PATTERN = r"[A-Z]?[a-z/_-]+|[A-Z/_-]+|[0-9+/_-]+"
KEYWORD_CONTEXT_CHARACTERS = 64
SURROUNDING_CHARACTERS = 512
MIN_NOVELTY = 0.85

# Common words in source code and configuration, used to build the compression dictionary.
COMMON_IDENTIFIERS = tuple("""
    access account address admin algorithm api application argument array attribute authentication
    authorization backend base bearer bucket buffer builder cache callback certificate change class
    client column command config configuration connection console constant container content context
    controller cookie count create credential current custom data database decode default delete
    description development directory document element enable encode encryption endpoint environment
    error event example exception expiration expires factory false field file filter format from
    function generate get global handler header here host http identifier implementation import
    index information initialize input insert instance interface internal invalid item key length
    list load local location login manager message method model module name null number object
    option output parameter parse password path placeholder private process production project
    property provider public query read refresh register remove replace repository request required
    reset resource response result return sample secret security server service session set settings
    signature signing source status storage store string system table temporary test time timeout
    token true type undefined update user username validate value variable verification version
    with write your
    """.split())
ALPHABETS = "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 01234567890"

SPAN_LIST_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class SecretScanner:
    """Scans texts for secrets, reusing one compressor and dictionary across calls."""

    def __init__(
        self,
        identifiers: Sequence[str] = COMMON_IDENTIFIERS,
        min_novelty: float = MIN_NOVELTY,
    ):
        compression_dict = zstandard.ZstdCompressionDict(
            f"{ALPHABETS} {_join_case_variants(identifiers)}".encode(),
            zstandard.DICT_TYPE_RAWCONTENT,
        )
        self._compress = zstandard.ZstdCompressor(
            level=19, dict_data=compression_dict
        ).compress
        # Reversed words give the entropy coder typical letter frequencies without producing
        # matches. Without them, every letter in a short text would cost a full byte.
        self._letters = _join_case_variants([word[::-1] for word in identifiers[::2]])
        self._min_novelty = min_novelty

    def scan(self, text: str) -> list[Span]:
        """Return all spans, sorted by start and then by kind (`BASE_KINDS`, then `NOVEL_KIND`)."""
        base_spans = [
            (kind, *match.span())
            for kind, pattern, min_length in BASE_PATTERNS
            for match in re.finditer(pattern, text)
            if len(match[match.re.groups]) >= min_length
        ]
        base_spans.sort(key=lambda span: span[1])
        return sorted(
            [*base_spans, *self._novel_spans(text, base_spans)],
            key=lambda span: span[1],
        )

    def novelty(self, candidate: str, context: str) -> float:
        """Return the compressed bytes per character that the candidate adds to its context.

        Occurrences of the candidate are removed from the context so repeated secrets are detected.
        """
        baseline = f"{self._letters} {context.replace(candidate, '')} ".encode()
        added_bytes = len(self._compress(baseline + candidate.encode())) - len(
            self._compress(baseline)
        )
        return added_bytes / len(candidate)

    def _novel_spans(self, text: str, base_spans: list[Span]) -> Iterator[Span]:
        starts = [start for _, start, _ in base_spans]
        max_ends = [0, *accumulate((end for _, _, end in base_spans), max)]
        for match in re.finditer(CANDIDATE_PATTERN, text):
            start, end = match.span()
            if max_ends[bisect_right(starts, start)] >= end or re.fullmatch(
                PLAIN_TEXT_PATTERN, match[0]
            ):
                continue
            keyword_context = text[
                max(start - KEYWORD_CONTEXT_CHARACTERS, 0) : start
            ].rpartition("\n")[2]
            if re.search(
                SENSITIVE_KEYWORD_PATTERN, keyword_context, re.ASCII | re.IGNORECASE
            ):
                before = text[max(start - SURROUNDING_CHARACTERS, 0) : start]
                after = text[end : end + SURROUNDING_CHARACTERS]
                if self.novelty(match[0], before + after) >= self._threshold(
                    end - start
                ):
                    yield NOVEL_KIND, start, end

    def _threshold(self, length: int) -> float:
        """Return the minimum novelty for a candidate of this length.

        Characters beyond the first 32 need only add five bits each, because a longer string
        amortizes the cost of its own entropy coding table.
        """
        return (
            self._min_novelty * min(length, 32) + 5 / 8 * max(length - 32, 0)
        ) / length


def find_secret_spans(
    text: Column | str,
    identifiers: Sequence[str] = COMMON_IDENTIFIERS,
    min_novelty: float = MIN_NOVELTY,
) -> Column:
    """Return the secrets in a text as an array of (`kind`, `start`, `end`), ordered by start.

    Matches of the same base kind are leftmost and non-overlapping. Different kinds may overlap.
    """

    def scan(texts: pa.Array) -> pa.Array:
        scanner = SecretScanner(identifiers, min_novelty)
        spans_by_row = [()] * len(texts)
        needs_scan = pc.match_substring_regex(
            texts, f"AKIA|[0-9a-f]{{24}}|(?i:{SENSITIVE_KEYWORD_PATTERN})"
        )
        for row in np.flatnonzero(needs_scan.to_numpy(zero_copy_only=False)):
            spans_by_row[row] = scanner.scan(texts[row].as_py())
        return pa.array(spans_by_row, SPAN_LIST_TYPE)

    return map_texts(text, scan, "array<struct<kind: string, start: int, end: int>>")


def redact_secrets(docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Redact secrets in `text`, keeping all rows and columns. Text without secrets is unchanged."""
    spans_col = unique_column_name(docs, "spans")
    scanned = docs.withColumn(spans_col, find_secret_spans("text"))
    return scanned.withColumn(
        "text", redact(col("text"), col(spans_col), placeholder)
    ).drop(spans_col)


def _join_case_variants(words: Sequence[str]) -> str:
    return " ".join(
        ["_".join(words).upper(), "".join(map(str.title, words)), "_".join(words)]
    )

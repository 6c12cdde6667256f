"""Detect personal data (PII) in text using only Spark built-in functions, without a shuffle.

For each kind, a regex finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower their score. Valid spans of the base kinds are always reported. The
other kinds are easier to confuse with ordinary numbers and must score at least `MIN_SCORE`.

The patterns use possessive quantifiers and match only from the start of a run of their characters,
so they run in linear time and do not overflow the stack, even on a megabyte of digits.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    concat,
    concat_ws,
    conv,
    flatten,
    forall,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from spendtrace.llm.columns import let, prefix_scan, sanitize_text

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.3
# Words that suggest a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "build|invoice|isbn|order|part|release|serial|sku|tracking|version"
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. Only text matching the cheap `hint` regex is searched."""

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    context_words: str
    always_reported: bool = False


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (position % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Check whether an IBAN without spaces has valid check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _make_checksum_validator(
    min_length: int, max_length: int, checksum: Callable[[Column], Column] = isnotnull
) -> Callable[[Column], Column]:
    """Build a validator that strips a match to 0-9 and A-Z, then checks its length and checksum."""

    def is_valid(normalized: Column) -> Column:
        has_valid_length = length(normalized).between(min_length, max_length)
        return when(has_valid_length, checksum(normalized)).otherwise(False)

    return lambda match: let(regexp_replace(match, "[^0-9A-Z]", ""), is_valid)


def _is_ipv4_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: octet.rlike(r"^0*(25[0-5]|2[0-4]\d|1?\d?\d)$"),
    )


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike(r"^(000|666|9)|-00-|-0000")


CARD_CONTEXT_WORDS = "amex|card|credit|debit|mastercard|payment|visa"
PHONE_CONTEXT_WORDS = "call|cell|fax|mobile|phone|tel|telephone"
RECOGNIZERS = (
    Recognizer(
        kind="email",
        hint="@",
        pattern=r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_valid=isnotnull,
        score=0.8,
        context_words="contact|email|mail|write",
        always_reported=True,
    ),
    Recognizer(
        kind="ip",
        hint=r"\d",
        pattern=r"(?<!\d)\d++\.\d++\.\d++\.\d++",
        is_valid=_is_ipv4_address,
        score=0.6,
        context_words="address|client|host|ip|server",
        always_reported=True,
    ),
    Recognizer(
        kind="card",
        hint=r"\d",
        pattern=r"\d(?:[ -]?\d){15,}+",
        is_valid=_make_checksum_validator(16, 19, passes_luhn),
        score=0.7,
        context_words=CARD_CONTEXT_WORDS,
        always_reported=True,
    ),
    Recognizer(
        kind="phone",
        hint=r"\d",
        pattern=r"\+\d[ ().\d-]+\d",
        is_valid=_make_checksum_validator(8, 15),
        score=0.6,
        context_words=PHONE_CONTEXT_WORDS,
        always_reported=True,
    ),
    Recognizer(
        kind="iban",
        hint=r"\d",
        pattern=r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
        is_valid=_make_checksum_validator(15, 34, passes_mod97),
        score=0.8,
        context_words="account|bank|iban|transfer",
    ),
    Recognizer(
        kind="short_card",
        hint=r"\d",
        pattern=r"\d(?:[ -]?\d){12,}+",
        is_valid=_make_checksum_validator(13, 15, passes_luhn),
        score=0.4,
        context_words=CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="ssn",
        hint=r"\d",
        pattern=r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
        is_valid=_is_social_security_number,
        score=0.4,
        context_words="social security|ssn|taxpayer",
    ),
    Recognizer(
        kind="local_phone",
        hint=r"\d",
        pattern=r"(?<![\w+(]|\d[ .-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![ .-]?\d)",
        is_valid=isnotnull,
        score=0.3,
        context_words=PHONE_CONTEXT_WORDS,
    ),
)
BASE_KINDS = tuple(
    recognizer.kind for recognizer in RECOGNIZERS if recognizer.always_reported
)


def find_pii_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of (`kind`, `start`, `end`, `score`) spans, ordered by recognizer and start.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is not
    retried in a shorter form. Null or empty text has no spans.
    """
    hints = list(dict.fromkeys(recognizer.hint for recognizer in recognizers))

    def run_recognizers(sanitized: Column, has_hint: Column) -> Column:
        span_arrays = (
            when(
                has_hint[hints.index(recognizer.hint)],
                _find_recognizer_spans(sanitized, recognizer, min_score),
            )
            for recognizer in recognizers
        )
        return flatten(array_compact(array(*span_arrays)))

    def find_spans(sanitized: Column) -> Column:
        return let(
            array(*map(sanitized.rlike, hints)),
            lambda has_hint: run_recognizers(sanitized, has_hint),
        )

    return let(sanitize_text(text), find_spans)


def _find_recognizer_spans(
    text: Column, recognizer: Recognizer, min_score: float
) -> Column:
    """Return one recognizer's spans, or null if its pattern does not match.

    Offsets are cumulative sums of the lengths of the matches and the gaps between them.
    """

    def contains_any(context: Column, words: str) -> Column:
        return context.rlike(rf"(?i)\b(?:{words})\b").cast("int")

    def score(context: Column) -> Column:
        evidence = contains_any(context, recognizer.context_words) - contains_any(
            context, NEGATIVE_CONTEXT_WORDS
        )
        adjusted = F.round(recognizer.score + CONTEXT_WEIGHT * evidence, 2)
        return greatest(least(adjusted, lit(1.0)), lit(0.0))

    def build_spans(matches: Column, gaps: Column) -> Column:
        def to_span(end: Column, i: Column) -> Column:
            width = lit(CONTEXT_CHARACTERS)
            context = concat_ws(" ", right(gaps[i], width), left(gaps[i + 1], width))
            span_struct = struct(
                lit(recognizer.kind).alias("kind"),
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                let(context, score).alias("score"),
            )
            return when(recognizer.is_valid(matches[i]), span_struct)

        offset_deltas = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        spans = transform(prefix_scan(offset_deltas, lambda a, b: a + b), to_span)
        threshold = 0.0 if recognizer.always_reported else min_score
        return F.filter(spans, lambda span: span["score"] >= threshold)

    def build_spans_if_matched(matches: Column) -> Column:
        matched_spans = let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, matched_spans)

    return let(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans_if_matched
    )

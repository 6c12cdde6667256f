"""Utilities for text spans, represented as arrays of structs with `kind`, `start` and `end`.

Offsets are zero-based code point indices, and the end is exclusive.
"""

from codecs import BOM_UTF32_BE
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    concat,
    concat_ws,
    decode,
    encode,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from spendtrace.llm.columns import let, prefix_scan, sanitize_text

PLACEHOLDER = "[REDACTED]"


def count_spans_by_kind(spans: Column | str, kind: str) -> Column:
    """Count the spans of the given kind."""
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def format_spans(spans: Column | str) -> Column:
    """Format spans as comma-separated kind:start:end entries, preserving their order."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def redact(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each group of overlapping spans with a placeholder. Text without spans is unchanged.

    The text is sliced as UTF-32 for constant-time offset lookups, so time and memory are linear.
    """

    def replace_spans(sorted_spans: Column, utf32_bytes: Column) -> Column:
        def decode_segment(start: Column, stop: Column) -> Column:
            # The decoder strips a leading byte-order mark, so prepend one to preserve the text's own.
            segment = concat(
                lit(BOM_UTF32_BE), substr(utf32_bytes, start + 1, stop - start)
            )
            # Overlapping spans yield null, which array_join skips along with its placeholder.
            return when(start <= stop, decode(segment, "UTF-32"))

        starts = prefix_scan(array_prepend(sorted_spans["end"], 0), greatest)
        stops = array_append(sorted_spans["start"], octet_length(utf32_bytes))
        return array_join(zip_with(starts, stops, decode_segment), placeholder)

    def to_byte_offsets(span: Column) -> Column:
        return struct(
            (4 * span["start"]).alias("start"), (4 * span["end"]).alias("end")
        )

    redacted = let(
        sort_array(transform(spans, to_byte_offsets)),
        lambda sorted_spans: let(
            encode(sanitize_text(text), "UTF-32"), partial(replace_spans, sorted_spans)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)

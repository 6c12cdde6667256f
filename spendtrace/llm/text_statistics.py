"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import math
import operator
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column

from spendtrace.llm.batches import to_list_array, map_texts, to_python_list

# The fraction of a text's bytes in each of these classes is reported as a statistic.
BYTE_CLASSES = {
    "lower_case": bytes(range(ord("a"), ord("z") + 1)),
    "upper_case": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "white_space": b" \t\n\v\f\r",
    "stops_and_commas": b".,",
    "other_punctuation": b"!\"'()-:;?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "distinct_words",
    "commonest_word",
    "stuttered_words",
    "distinct_word_pairs",
    "distinct_lines",
    "finished_lines",
    "byte_entropy",
    "compressed_size",
    *BYTE_CLASSES,
)

_BYTE_CLASS_MASKS = np.array(
    [
        [byte in class_bytes for byte in range(256)]
        for class_bytes in BYTE_CLASSES.values()
    ]
)


def text_statistics(text: Column | str) -> Column:
    """Compute `STATISTICS` as an array. Values are always finite, and 0 for null or empty text."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        rows = [
            _compute_statistics(text_bytes, compressor)
            for text_bytes in to_python_list(texts.cast(pa.binary()))
        ]
        return to_list_array(
            np.array(rows, np.float32).reshape(len(rows), len(STATISTICS))
        )

    return map_texts(text, compute_batch, "array<float>")


def _compute_statistics(
    text: bytes, compressor: zstandard.ZstdCompressor
) -> list[float]:
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_bytes, n_words, n_lines = (max(len(items), 1) for items in (text, words, lines))
    word_counts = Counter(words)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / n_bytes
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    return [
        math.log1p(len(words)),
        math.log1p(len(text) / n_words),
        math.log1p(len(words) / n_lines),
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        len(set(pairwise(words))) / max(n_words - 1, 1),
        len(set(lines)) / n_lines,
        sum(line[-1] in b".!?\"'" for line in lines) / n_lines,
        nonzero_freqs @ np.log2(1 / nonzero_freqs),
        min(len(compressor.compress(text)), len(text)) / n_bytes,
        *(_BYTE_CLASS_MASKS @ byte_freqs),
    ]

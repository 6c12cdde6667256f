"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

Words are the matches of `SPLIT_PATTERN`. Running the regex over every text would cost more than all
the BPE merges, so match boundaries are computed with vectorized array operations instead.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from spendtrace.llm.batches import to_python_list

# The split pattern used by the public 50k rank files, and the contractions it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def split_words(
    texts: pa.Array, mergeable_pairs: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened words as bytes, and per-text word offsets ending with the total count.

    A word is also split between adjacent bytes a and b unless `mergeable_pairs[256 * a + b]`.
    """
    content = b"".join(to_python_list(texts.cast(pa.binary())))
    byte_values = np.frombuffer(content + b"\0", np.uint8)
    is_boundary = byte_values & 0xC0 != 0x80
    is_boundary[is_boundary] = _find_match_starts(
        content.decode(), _lengths_to_offsets(pc.utf8_length(texts))
    )
    is_boundary[1:] |= ~mergeable_pairs[
        byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
    ]
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(
        offsets, _lengths_to_offsets(pc.binary_length(texts))
    )


def _find_match_starts(joined_text: str, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of match starts, with an entry per character and one for the end position."""
    code_points = np.frombuffer(f"{joined_text}\0\0".encode("utf-32-le"), np.uint32)
    char_classes = _build_char_class_table()[code_points]
    is_text_boundary = np.zeros(len(code_points), bool)
    is_text_boundary[text_offsets] = True
    is_start = is_text_boundary.copy()
    is_start[1:] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run. If it is a space, it prefixes the next word.
    is_last_whitespace = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_boundary[1:]
    )
    is_start[:-1] |= is_last_whitespace
    is_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], start=1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_boundary[matches + offset]
            ]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return is_start[:-1]


def _lengths_to_offsets(lengths: pa.Array) -> np.ndarray:
    return np.insert(lengths.to_numpy().cumsum(), 0, 0)


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    all_chars = (
        np.arange(len(char_classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _SPACE: r"\s+",
    }.items():
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    return char_classes

"""Batch tokenization using a tokenizer file from the `tokenizers` library."""

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spendtrace.llm.batches import to_python_list
from spendtrace.llm.word_table import ID_LIST_TYPE, WordTable, group_ids_by_text

REMEMBERED_BYTES = 64 << 20
WORDS_PER_CALL = 256
WHITESPACE_PROBE = " It's  two\twords,\r\nor 12 34 \x0b\x0c more . \n"


class BatchTokenizer:
    """Produces exactly the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A tokenizer that drops whitespace encodes each word independently. In that case, words are
    tokenized once and cached up to `REMEMBERED_BYTES`, which is several times faster.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = WordTable()
        per_word_ids = (
            self._encode_words(WHITESPACE_PROBE.split()).flatten().to_pylist()
        )
        self._drops_white_space = per_word_ids == self._encode_text(WHITESPACE_PROBE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._drops_white_space:
            return pa.array(map(self._encode_text, to_python_list(texts)), ID_LIST_TYPE)
        words = pc.ascii_split_whitespace(texts)
        row_indices, uncached_words = self._known.locate(words.flatten())
        table = self._known.extended(
            uncached_words, self._encode_words(to_python_list(uncached_words))
        )
        if table.words.nbytes + table.ids.nbytes <= REMEMBERED_BYTES:
            self._known = table
        return group_ids_by_text(words, table.ids.take(row_indices))

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids = array("i")
        counts = np.zeros(len(words) + 1, np.int32)
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.extend(encoded.ids)
            np.add.at(counts, np.array(encoded.word_ids, int) + start + 1, np.int32(1))
        return pa.ListArray.from_arrays(
            counts.cumsum(dtype=np.int32), np.array(ids, np.int32)
        )

"""A cache of token ids by word, so that each distinct word is tokenized only once."""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_LIST_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class WordTable:
    """A lookup table from word to token ids. For duplicate words, the last row takes precedence."""

    words: pa.Array = field(default_factory=lambda: pa.array([], pa.string()))
    ids: pa.Array = field(default_factory=lambda: pa.array([], ID_LIST_TYPE))

    def __len__(self) -> int:
        return len(self.words)

    def locate(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each word's row index and the distinct unknown words, indexed as if appended."""
        encoded = words.cast(self.words.type).dictionary_encode()
        dict_indices = (
            pc.index_in(self.words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        row_indices = np.full(len(encoded.dictionary), -1, np.int32)
        np.maximum.at(
            row_indices,
            dict_indices[dict_indices >= 0],
            np.flatnonzero(dict_indices >= 0).astype(np.int32),
        )
        is_unknown = row_indices < 0
        row_indices[is_unknown] = len(self) + np.arange(is_unknown.sum())
        return row_indices[encoded.indices.to_numpy()], encoded.dictionary.filter(
            is_unknown
        )

    def extended(self, words: pa.Array, ids: pa.Array) -> "WordTable":
        """Return a new table with the given words and token ids appended."""
        return WordTable(
            pa.concat_arrays([self.words, words]), pa.concat_arrays([self.ids, ids])
        )


def group_ids_by_text(
    words_per_text: pa.ListArray, ids_per_word: pa.ListArray
) -> pa.ListArray:
    """Regroup per-word token ids, given in flattened word order, into one list per text."""
    word_offsets = words_per_text.offsets.to_numpy()
    offsets = ids_per_word.offsets.to_numpy()[word_offsets - word_offsets[0]]
    return pa.ListArray.from_arrays(offsets, ids_per_word.values)

"""The tokens of a batch of texts, found inside a task.

They are the same as those of ``functions.text.tokens``. An encoder that runs in Python anyway is several
times faster if it receives whole texts than if the JVM sends it every token as a string of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscout.functions.text import TOKEN_PATTERN
from shelfscout.matrices import SparseMatrix, element_rows

# What each byte becomes: a letter its lower case, a digit itself, and any other a space.
_TOKEN_BYTES = bytes(
    byte if re.fullmatch(TOKEN_PATTERN, chr(byte)) else ord(" ")
    for byte in bytes(range(256)).lower()
)

# The only letters beyond ASCII whose lower case holds an ASCII letter.
_LOWERED_INTO_ASCII = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"

# Counting tokens takes many times the memory of the text itself.
_CHUNK_BYTES = 1 << 20


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts, each whole and in order, in portions of about a megabyte that have buffers of their own."""
    ends = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0)))
    cuts = [0, *(np.flatnonzero(np.diff(ends // _CHUNK_BYTES)) + 1), len(texts)]
    return (pa.concat_arrays([texts[start:end]]) for start, end in zip(cuts, cuts[1:]))


@dataclass(frozen=True)
class TokenOccurrences:
    """Every occurrence of a token in some texts: the row of its text, and its place in ``distinct``."""

    rows: np.ndarray
    numbers: np.ndarray
    distinct: pa.Array
    text_count: int

    @classmethod
    def in_texts(cls, texts: pa.Array) -> TokenOccurrences:
        """The occurrences in a column of texts. A null text has none."""
        for letter in _LOWERED_INTO_ASCII:
            if re.search(letter.encode(), texts.buffers()[-1] or b""):
                texts = pc.replace_substring(texts, letter, letter.lower())
        validity, offsets, characters = texts.buffers()
        buffers = [
            validity,
            offsets,
            pa.py_buffer(bytes(characters or b"").translate(_TOKEN_BYTES)),
        ]
        pieces = pc.ascii_split_whitespace(
            pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset)
        )
        coded = pc.list_flatten(pieces).dictionary_encode()
        numbers = np.asarray(coded.indices)
        is_token = numbers != coded.dictionary.index("").as_py()
        return cls(
            element_rows(pieces)[is_token],
            numbers[is_token],
            coded.dictionary,
            len(texts),
        )

    def per_text(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=self.text_count)

    def counts(self, vocabulary: pa.Array) -> SparseMatrix:
        """How often each text holds each token of ``vocabulary``. Word order leaves no trace in it."""
        places = np.asarray(pc.index_in(self.distinct, vocabulary).fill_null(-1))[
            self.numbers
        ]
        cells, counts = np.unique(
            (self.rows * len(vocabulary) + places)[places >= 0], return_counts=True
        )
        rows, columns = np.divmod(cells, len(vocabulary))
        return SparseMatrix(rows, columns, counts, (self.text_count, len(vocabulary)))

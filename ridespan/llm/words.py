"""Split a chunk of UTF-8 texts into words."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass
class WordBatch:
    """The words of several texts, flattened in text order."""

    strings: pa.LargeBinaryArray
    bounds: np.ndarray
    """Text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""
    starts: np.ndarray
    """The byte offset of each word within its text."""
    lengths: np.ndarray
    _encoded: pa.DictionaryArray | None = None

    def distinct(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Return the distinct words and each word's index into them."""
        if self._encoded is None:
            self._encoded = self.strings.dictionary_encode()
        return self._encoded.dictionary, self._encoded.indices.to_numpy().astype(
            np.int64
        )


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> WordBatch:
    """Split on ASCII ``separators``, which must include a space; ``lower`` lowercases A-Z only."""
    contents = texts.to_pylist()
    joined = b" ".join([b"", *contents, b""])
    if lower:
        joined = joined.lower()
    word_byte_table = bytes(code not in separators for code in range(256))
    word_mask = np.frombuffer(joined.translate(word_byte_table), bool)
    edges = np.flatnonzero(word_mask[1:] != word_mask[:-1])
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    text_starts = np.cumsum([0, *(len(content) + 1 for content in contents)])
    bounds = np.searchsorted(starts, text_starts)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(joined.translate(None, separators)),
    ]
    strings = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return WordBatch(
        strings, bounds, starts - np.repeat(text_starts[:-1], np.diff(bounds)), lengths
    )


def lookup_word_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1. Neither array may contain duplicates."""
    if len(vocabulary) <= len(words):
        return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
    # Building the hash table dominates the cost, so always build it from the shorter array.
    reverse_indices = lookup_word_indices(words, vocabulary)
    indices = np.full(len(words), -1)
    indices[reverse_indices[reverse_indices >= 0]] = np.flatnonzero(
        reverse_indices >= 0
    )
    return indices


def remove_spans(text: bytes, starts: Iterable[int], ends: Iterable[int]) -> bytes:
    """Remove the given byte ranges from ``text``. The ranges must be sorted and disjoint."""
    return b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )


class WordCache(dict):
    """Memoizes a per-word function for a bounded number of short words."""

    MAX_WORDS = 2**20
    MAX_LENGTH = 48

    def __init__(self, compute: Callable[[bytes], Any]) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, word: bytes) -> Any:
        value = self._compute(word)
        if len(self) < self.MAX_WORDS and len(word) <= self.MAX_LENGTH:
            self[word] = value
        return value

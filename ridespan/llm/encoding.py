"""Encode texts as packed token ids using a ``tokenizers`` file.

A tokenizer that lowercases, marks word ends and drops whitespace assigns a word the same ids
regardless of context. Such a tokenizer is called once per distinct word, which is about ten times
faster than encoding whole texts.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ridespan.llm.arrays import segment_sums
from ridespan.llm.words import lookup_word_indices, split_words

_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = '.,:;!?")*#$%&'
_MAX_MEMORY_BYTES = 2**25
# Word-by-word encoding is used only if it reproduces the tokenizer's ids for this text.
_PROBE_TEXT = f"It's  Über-café,\tNO.\n 1984!? á {_LETTERS}{_PUNCTUATION} 漢字\r\n"


def _is_latin1_alpha(words: pa.Array) -> pa.Array:
    return pc.match_substring_regex(words, f"^[{_LETTERS}]+$")


class TextEncoder:
    """Encoder that reproduces the tokenizer's ids exactly, without special tokens or truncation."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.id_bytes = 2 if max(tokenizer.get_vocab().values()) < 2**16 else 4
        self._code = "H" if self.id_bytes == 2 else "I"
        self._known_parts = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())
        self.by_word = False
        end_of_word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if end_of_word_suffix and tokenizer.normalizer and tokenizer.pre_tokenizer:
            self._spelling = {ord(letter): self._spelled(letter) for letter in _LETTERS}
            probe_ids = self._encode_words(pa.array([_PROBE_TEXT.encode()]))
            self.by_word = probe_ids == [self._encode_whole(_PROBE_TEXT)]

    def encode(self, texts: pa.BinaryArray) -> list[bytes]:
        """Encode each UTF-8 text as little-endian token ids of ``id_bytes`` bytes each."""
        if self.by_word:
            return self._encode_words(texts)
        return [self._encode_whole(text.decode()) for text in texts.to_pylist()]

    def pack(self, ids: list[int]) -> bytes:
        """Pack token ids into the binary format that :meth:`encode` returns."""
        return struct.pack(f"<{len(ids)}{self._code}", *ids)

    def _spelled(self, letter: str) -> str:
        """Normalize and pre-tokenize a letter into the form the tokenizer's model receives."""
        normalized = self._tokenizer.normalizer.normalize_str(letter)
        return "".join(
            part
            for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    def _encode_whole(self, text: str) -> bytes:
        return self.pack(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_words(self, texts: pa.BinaryArray) -> list[bytes]:
        words = split_words(texts)
        distinct_words, word_indices = words.distinct()
        ids = self._ids_of_words(distinct_words.cast(pa.string())).take(word_indices)
        sizes = segment_sums(pc.binary_length(ids).to_numpy(), words.bounds)
        packed_ids = ids.buffers()[2].to_pybytes()
        return [
            packed_ids[end - size : end] for size, end in zip(sizes, np.cumsum(sizes))
        ]

    def _ids_of_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Encode words, splitting alphabetic Latin-1 ones into a lowercase stem and punctuation."""
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        is_alpha = _is_latin1_alpha(stems)
        prefixes = pc.if_else(is_alpha, pc.utf8_lower(stems), words)
        suffixes = pc.if_else(is_alpha, pc.utf8_ltrim(words, _LETTERS), "")
        ids = self._ids_of_parts(pa.concat_arrays([prefixes, suffixes]))
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _ids_of_parts(self, parts: pa.StringArray) -> pa.BinaryArray:
        """Encode word parts, tokenizing only cache misses and caching up to the memory limit."""
        encoded = parts.dictionary_encode()
        cache_indices = lookup_word_indices(
            self._known_parts, encoded.dictionary
        ).astype(np.int64)
        uncached = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_parts) + np.arange(
            len(uncached)
        )

        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling
        new_ids = [
            (
                self.pack(
                    [token.id for token in tokenize(part.translate(translation_table))]
                )
                if is_alpha
                else self._encode_whole(part)
            )
            for part, is_alpha in zip(
                uncached.to_numpy(False),
                _is_latin1_alpha(uncached).to_numpy(False).tolist(),
            )
        ]
        ids = pa.concat_arrays([self._known_ids, pa.array(new_ids, pa.binary())])
        if ids.nbytes + self._known_parts.nbytes + uncached.nbytes <= _MAX_MEMORY_BYTES:
            self._known_parts, self._known_ids = (
                pa.concat_arrays([self._known_parts, uncached]),
                ids,
            )
        return ids.take(cache_indices[encoded.indices.to_numpy()])

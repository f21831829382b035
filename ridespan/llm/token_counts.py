"""Count a unigram tokenizer's tokens without materialising them.

An Aho-Corasick automaton finds a word's vocabulary matches in order of end position, and a Viterbi
pass tracks only the best score and its token count. Counts match the ``tokenizers`` library's
``Unigram`` model with the ``Metaspace`` pre-tokenizer. Counting is map-only, with no shuffle.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from ridespan.llm.batches import annotate, share
from ridespan.llm.documents import KeepColumns
from ridespan.llm.words import WordCache

WORD_START = "\u2581"
# An out-of-vocabulary character scores this much less than the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0


class UnigramVocabulary(NamedTuple):
    """The pieces of a unigram model and their scores."""

    scores: Mapping[str, float]
    byte_fallback: bool = False
    """Whether unknown characters count as one token per byte instead of one per consecutive run."""


def load_vocabulary(model_file: str) -> UnigramVocabulary:
    """Load the normal pieces of a SentencePiece model; special tokens are treated as plain text.

    The model's normalisation rules are not applied. A BPE model's scores are used as unigram
    scores, so words may be segmented differently than by its merge rules.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_unused,
        model.is_byte,
    )
    ids = range(model.get_piece_size())
    normal_ids = [
        piece for piece in ids if not any(check(piece) for check in special_checks)
    ]
    scores = {model.id_to_piece(piece): model.get_score(piece) for piece in normal_ids}
    return UnigramVocabulary(scores, any(map(model.is_byte, ids)))


class _ViterbiTokenCounter:
    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._alphabet = frozenset(
            piece for piece in vocabulary.scores if len(piece) == 1
        )
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = vocabulary.byte_fallback

    def _unknown(self, word: str) -> Iterator[tuple]:
        """Yield a match for each out-of-vocabulary character.

        A token count of 0 means consecutive unknown characters are fused into one token.
        """
        for position, character in enumerate(word):
            if character not in self._alphabet:
                n_tokens = len(character.encode()) if self._byte_fallback else 0
                yield position, (1, self._unknown_score, n_tokens)

    def count(self, word_bytes: bytes) -> int:
        """Count the tokens in one word.

        At each end position the longest match comes first and only a higher score replaces it, so
        ties favour the longest final piece, and unknown characters have the lowest priority.
        """
        word = WORD_START + word_bytes.decode(errors="replace")
        matches = self._automaton.iter(word)
        if not self._alphabet.issuperset(word):
            matches = heapq.merge(matches, self._unknown(word), key=itemgetter(0))
        # Both lists are indexed by a prefix's last position; index -1 is the empty prefix.
        best_scores = [-math.inf] * len(word) + [0.0]
        token_counts = [0] * (len(word) + 1)
        unknown_end = None
        for end, (length, score, n_tokens) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                if not n_tokens:
                    n_tokens = int(unknown_end != end - 1)
                    unknown_end = end
                best_scores[end], token_counts[end] = (
                    score,
                    token_counts[end - length] + n_tokens,
                )
        return token_counts[-2]


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, keep: KeepColumns = None
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the best-scoring segmentation of the full text.

    A word begins at the start of the text and at every space. Null or empty text has no tokens.
    Time and memory are linear in the text length, even for a single long word.
    """
    shared_counter = share(docs.sparkSession, _ViterbiTokenCounter(vocabulary))
    count_cache = WordCache(lambda word: shared_counter.value.count(word))

    def count_text_tokens(text: bytes) -> int:
        words = text.replace(WORD_START.encode(), b" ").removeprefix(b" ").split(b" ")
        return sum(map(count_cache.__getitem__, words)) if text else 0

    def count_batch_tokens(batch: pa.RecordBatch) -> list[list[int]]:
        return [[count_text_tokens(text) for text in batch["text"].to_pylist()]]

    return annotate(docs, "n_tokens bigint", count_batch_tokens, keep)

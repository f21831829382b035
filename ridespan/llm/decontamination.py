"""Remove passages that match benchmark items from training documents.

The items are indexed in a broadcast suffix automaton, and each task streams its documents' words
through it. This needs no shuffle, so duplicate documents and frequent passages cannot cause skew.

A benchmark too large for one automaton is searched in groups. Intermediate passes stage only their
matches, keyed by text digest. The final pass joins them back and removes all spans at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    flatten,
    greatest,
    lit,
    regexp_count,
    sha2,
    unhex,
)

from ridespan.llm.arrays import expand_ranges, merge_ranges, run_starts
from ridespan.llm.batches import annotate, share
from ridespan.llm.documents import (
    Carried,
    KeepColumns,
    text_bytes,
    text_or_empty,
    with_exclusive_prefix_sum,
)
from ridespan.llm.suffix_automaton import SuffixAutomaton, build_automaton
from ridespan.llm.words import (
    NOT_ALPHANUMERIC,
    lookup_word_indices,
    split_words,
    remove_spans,
)
from ridespan.operators.columns import union_by_name
from ridespan.operators.joins import join_lookup, estimate_row_bytes
from ridespan.session import stage_to_parquet

# An automaton and its windows use about nine bytes of task memory per byte of item text.
MAX_AUTOMATON_TEXT = 24 * 2**20
# Memory use grows with the word count, so each word counts as at least this many bytes.
_WORD_BYTES = 6
_WORD_PATTERN = r"[0-9A-Za-z\P{ASCII}]+"

_MATCH_FIELDS = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "longest_match": "bigint",
    "item_ids": "array<string>",
    "spans": "array<struct<start: bigint, end: bigint>>",
    "clean_text": "binary",
}
_MERGED_COLUMNS = ("longest_match", "item_ids", "spans")


class _BenchmarkIndex:
    """Suffix automaton over benchmark items, with each window marked at its corresponding state.

    A window is a word n-gram whose length equals its item's match threshold. Windows are numbered
    by state and width, and each links to the longest window that is a proper suffix of it.
    """

    def __init__(self, items: pa.Table, max_words: int, max_coverage: float) -> None:
        self.vocabulary, symbols, bounds = _dictionary_encode_words(items["text"])
        self._automaton, prefix_states = build_automaton(symbols, bounds)
        self._item_ids = items["item_id"].combine_chunks()
        thresholds = np.minimum(
            max_words, np.ceil(max_coverage * np.diff(bounds))
        ).astype(np.int32)
        states, widths, self._owners = _item_windows(
            self._automaton, prefix_states, bounds, thresholds
        )
        group_starts = run_starts(states, widths)
        self._owner_bounds = np.append(group_starts, len(states)).astype(np.int32)
        states = states[group_starts]
        self._widths = widths[group_starts]

        widest_by_state = np.full(len(self._automaton.link), -1, np.int32)
        np.maximum.at(widest_by_state, states, np.arange(len(states), dtype=np.int32))
        self._longest = widest_by_state[
            self._automaton.first_marked(widest_by_state >= 0)
        ]
        self._shorter = self._longest[self._automaton.link[states]]
        narrower_windows = np.flatnonzero(states[1:] == states[:-1])
        self._shorter[narrower_windows + 1] = narrower_windows

    def search(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest match length and longest window (-1 if none) ending at each word."""
        states, match_lengths = self._automaton.matches(symbols, bounds)
        windows = self._longest[states]
        positions = np.flatnonzero(windows >= 0)
        while len(
            positions := positions[
                self._widths[windows[positions]] > match_lengths[positions]
            ]
        ):
            windows[positions] = self._shorter[windows[positions]]
            positions = positions[windows[positions] >= 0]
        return match_lengths, windows

    def hits(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, set[str]]:
        """Return the first and last word index of a text's windows, and all matching item ids."""
        last_indices = np.flatnonzero(windows >= 0)
        matched_windows = windows[last_indices]
        item_ids = set()
        while len(matched_windows):
            matched_windows = np.unique(matched_windows)
            starts = self._owner_bounds[matched_windows]
            stops = self._owner_bounds[matched_windows + 1]
            item_indices = np.unique(
                self._owners[expand_ranges(starts, stops - starts)]
            )
            item_ids.update(self._item_ids.take(item_indices).to_pylist())
            matched_windows = self._shorter[matched_windows]
            matched_windows = matched_windows[matched_windows >= 0]
        return (
            last_indices - self._widths[windows[last_indices]] + 1,
            last_indices,
            item_ids,
        )


def _dictionary_encode_words(
    texts: pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each word's vocabulary index, and the text boundaries."""
    words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
    vocabulary, symbols = words.distinct()
    return vocabulary, symbols.astype(np.int32), words.bounds


def _item_windows(
    automaton: SuffixAutomaton,
    prefix_states: np.ndarray,
    bounds: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return each window's state, width and item index as a sorted, deduplicated (3, n) array."""
    parts = [np.empty((3, 0), np.int32)]
    for width in np.unique(thresholds[thresholds > 0]):
        item_indices = np.flatnonzero(thresholds == width)
        first_ends = bounds[item_indices] + width - 1
        n_windows = bounds[item_indices + 1] - first_ends
        states = automaton.shortened(
            prefix_states[expand_ranges(first_ends, n_windows)], width
        )
        rows = states, np.full_like(states, width), np.repeat(item_indices, n_windows)
        parts.append(np.array(rows, np.int32))
    windows = np.hstack(parts)
    windows = windows[:, np.lexsort(windows[::-1])]
    return windows[:, run_starts(*windows)]


def _item_groups(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield all benchmark items in groups that may exceed ``max_bytes`` by less than one item."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items_df = benchmark.select(item_id.alias("item_id"), text_bytes().alias("text"))
    item_bytes = greatest(
        estimate_row_bytes(items_df),
        regexp_count(text_or_empty(), lit(_WORD_PATTERN)) * _WORD_BYTES,
    )
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= max_bytes:
        yield items_df.toArrow()
        return
    staged_df = stage_to_parquet(
        with_exclusive_prefix_sum(items_df, ["item_id", "text"], item_bytes, "offset")
    )
    for start in range(0, total_bytes, max_bytes):
        yield staged_df.filter(
            col("offset").between(start, start + max_bytes - 1)
        ).toArrow()


def _search_chunk(index: _BenchmarkIndex, chunk: pa.RecordBatch) -> Iterator[tuple]:
    """Yield each document's ``_MATCH_FIELDS`` values, merged with those of previous item groups."""
    words = split_words(chunk["text"], NOT_ALPHANUMERIC, lower=True)
    distinct_words, word_indices = words.distinct()
    symbols = lookup_word_indices(index.vocabulary, distinct_words)[word_indices]
    match_lengths, windows = index.search(symbols, words.bounds)
    for row, doc_start, doc_end in zip(
        chunk.to_pylist(), words.bounds, words.bounds[1:]
    ):
        first_indices, last_indices, item_ids = index.hits(windows[doc_start:doc_end])
        longest_match = int(
            match_lengths[doc_start:doc_end].max(initial=row["longest_match"] or 0)
        )
        item_ids = sorted(item_ids.union(row["item_ids"] or ()))
        if not item_ids:
            yield doc_end - doc_start, 0, longest_match, [], [], row["text"]
            continue
        word_starts = words.starts[doc_start:doc_end]
        word_ends = word_starts + words.lengths[doc_start:doc_end]
        previous_spans = row["spans"] or ()
        starts, ends = merge_ranges(
            np.array(
                [
                    *word_starts[first_indices],
                    *(span["start"] for span in previous_spans),
                ]
            ),
            np.array(
                [*word_ends[last_indices], *(span["end"] for span in previous_spans)]
            ),
        )
        n_hit = (
            np.searchsorted(word_starts, ends) - np.searchsorted(word_starts, starts)
        ).sum()
        clean_text = remove_spans(row["text"], starts, ends)
        yield doc_end - doc_start, n_hit, longest_match, item_ids, list(
            zip(starts, ends)
        ), clean_text


def _search(docs: DataFrame, index: _BenchmarkIndex, keep: KeepColumns) -> DataFrame:
    broadcast_index = share(docs.sparkSession, index)
    previous_matches = {name: col(name) for name in _MERGED_COLUMNS}
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _MATCH_FIELDS.items()
    )
    input_columns = ["text", *previous_matches]

    def compute_match_columns(chunk: pa.RecordBatch) -> list[tuple]:
        return list(
            zip(*_search_chunk(broadcast_index.value, chunk.select(input_columns)))
        )

    return annotate(docs, schema, compute_match_columns, keep, **previous_matches)


def _with_digest(docs: DataFrame) -> DataFrame:
    return docs.withColumn("digest", unhex(sha2(text_bytes(), 256)))


def _with_previous_matches(
    docs: DataFrame, pass_results: Sequence[DataFrame] = ()
) -> DataFrame:
    """Add each text's matches from previous passes, or null columns if no pass has run."""
    if not pass_results:
        return docs.withColumns(
            {name: lit(None).cast(_MATCH_FIELDS[name]) for name in _MERGED_COLUMNS}
        )
    # Duplicate texts have identical matches, so each set holds at most one entry per pass.
    array_aggs = (
        flatten(collect_set(name)).alias(name) for name in ("item_ids", "spans")
    )
    longest_match = F.max("longest_match").alias("longest_match")
    matches_df = (
        union_by_name(pass_results).groupBy("digest").agg(longest_match, *array_aggs)
    )
    return join_lookup(_with_digest(docs), matches_df, ["digest"])


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    max_words: int = 10,
    max_coverage: float = 1.0,
    keep: KeepColumns = None,
    max_automaton_text: int = MAX_AUTOMATON_TEXT,
) -> DataFrame:
    """Remove spans matching at least ``max_words`` words or ``max_coverage`` of a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    ``benchmark`` has ``item_id`` and ``text`` columns. If it exceeds ``max_automaton_text`` bytes,
    it is searched in groups, one pass per group, with the same result.

    Adds ``n_words``, ``n_hit`` (words removed), ``longest_match`` (in words, even if below the
    thresholds), ``item_ids`` (distinct and sorted as strings), ``spans`` (removed byte ranges),
    ``clean_text`` and ``contaminated``. Matching uses the input; cleaned text is not rescanned.

    A null or empty text has no words and an empty ``clean_text``. An item without words matches
    nothing, and a null ``item_id`` is treated as the empty string. Texts are never truncated.
    """
    if max_words < 1 or not 0 < max_coverage <= 1:
        raise ValueError("max_words must be positive and max_coverage within (0, 1]")
    passthrough = Carried(docs, keep)
    groups = _item_groups(benchmark, max_automaton_text)
    pass_results = []
    items = next(groups)
    for next_items in groups:
        index = _BenchmarkIndex(items, max_words, max_coverage)
        matches_df = _search(
            _with_digest(_with_previous_matches(passthrough.docs)), index, ["digest"]
        )
        pass_results.append(
            stage_to_parquet(matches_df.select("digest", *_MERGED_COLUMNS))
        )
        items = next_items
    index = _BenchmarkIndex(items, max_words, max_coverage)
    matches_df = _search(
        _with_previous_matches(passthrough.docs, pass_results),
        index,
        passthrough.columns,
    )
    result_columns = {
        "clean_text": col("clean_text").cast("string"),
        "contaminated": col("n_hit") > 0,
    }
    return passthrough.result(
        matches_df.withColumns(result_columns), [*_MATCH_FIELDS, "contaminated"]
    )


def remove_contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, **limits: float
) -> DataFrame:
    """Remove the passages found by :func:`decontaminate`, updating ``n_chars`` if present.

    Contaminated documents with no words left are dropped. Clean documents, including those with
    null or empty text, are unchanged.
    """
    passthrough = Carried(docs)
    matches_df = decontaminate(passthrough.docs, benchmark, **limits)
    is_contaminated = col("contaminated")
    retained_df = matches_df.filter(~is_contaminated | (col("n_hit") < col("n_words")))
    return passthrough.rewritten(retained_df, is_contaminated, col("clean_text"))

import pickle
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridespan.llm import decontamination, queries
from ridespan.llm.decontamination import decontaminate
from ridespan.llm.suffix_automaton import build_automaton
from tests.helpers import get_final_plan, table, collect_sorted_rows
from tests.llm.brute_force import find_overlap, sha256

DOCS = "doc_id bigint, text string"
ITEMS = "item_id string, text string"
SEQUENCE_STRATEGY = st.text("abc", max_size=12)


def encode_sequences(sequences):
    """Encode sequences as a flat array of symbols and an array of sequence offsets."""
    symbols = np.array([ord(letter) for letter in "".join(sequences)], np.int64)
    return symbols, np.cumsum([0, *map(len, sequences)])


def build_item_index(items, max_words, max_coverage):
    ids = pa.array([item_id for item_id, _ in items], pa.string())
    texts = pa.array([text.encode() for _, text in items], pa.binary())
    items_table = pa.table({"item_id": ids, "text": texts})
    return decontamination._BenchmarkIndex(items_table, max_words, max_coverage)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(SEQUENCE_STRATEGY, max_size=4),
    st.lists(st.text("abcd", max_size=25), max_size=3),
)
def test_automaton_tracks_longest_match_within_each_text(items, texts):
    def find_longest_match_length(text, end):
        match_lengths = (
            n
            for n in range(1, end + 1)
            if any(text[end - n : end] in item for item in items)
        )
        return max(match_lengths, default=0)

    _, lengths = build_automaton(*encode_sequences(items))[0].matches(
        *encode_sequences(texts)
    )
    assert lengths.tolist() == [
        find_longest_match_length(text, i + 1)
        for text in texts
        for i in range(len(text))
    ]


@settings(deadline=None, database=None)
@given(st.lists(SEQUENCE_STRATEGY, max_size=4), st.integers(1, 4))
def test_truncated_prefix_state_matches_suffix_state(items, limit):
    automaton, prefix_states = build_automaton(*encode_sequences(items))
    suffixes = [item[: i + 1][-limit:] for item in items for i in range(len(item))]
    symbols, offsets = encode_sequences(suffixes)
    states, _ = automaton.matches(symbols, offsets)
    assert (
        automaton.shortened(prefix_states, limit).tolist()
        == states[offsets[1:] - 1].tolist()
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.text("ab", max_size=9), max_size=6),
    st.text("abc", max_size=30),
    st.integers(1, 6),
    st.sampled_from([0.3, 0.6, 1.0]),
)
def test_index_finds_all_nested_ngram_matches(
    sequences, letters, max_words, max_coverage
):
    items = [(str(i), " ".join(sequence)) for i, sequence in enumerate(sequences)]
    index = build_item_index(items, max_words, max_coverage)
    token_ids = {
        word.decode(): i for i, word in enumerate(index.vocabulary.to_pylist())
    }
    symbols = np.array([token_ids.get(letter, -1) for letter in letters], np.int64)
    starts, ends, item_ids = index.hits(
        index.search(symbols, np.array([0, len(letters)]))[1]
    )
    _, expected_positions, expected_ids = find_overlap(
        " ".join(letters), items, max_words, max_coverage
    )
    assert {
        i for start, end in zip(starts, ends) for i in range(start, end + 1)
    } == set(expected_positions)
    assert sorted(item_ids) == expected_ids


def test_serialized_index_is_under_ten_times_input_size():
    rng = random.Random(2)
    words = [f"w{rank:04}" for rank in range(5000)]
    weights = np.cumsum(1 / np.arange(1, len(words) + 1)).tolist()
    texts = (
        " ".join(rng.choices(words, cum_weights=weights, k=60)) for _ in range(999)
    )
    items = [(str(i), text) for i, text in enumerate(texts)]
    assert len(pickle.dumps(build_item_index(items, 10, 1.0))) < 10 * sum(
        len(text) for _, text in items
    )


def test_removes_only_matched_span_without_shuffle(spark):
    docs = table(
        spark,
        f"{DOCS}, N_HIT string",
        [(1, "Süß: RED, green blue! red green.", "mine")],
    )
    result = decontaminate(docs, table(spark, ITEMS, [(None, "red green blue")]))
    assert "Exchange" not in get_final_plan(result)
    row = result.first()
    assert row[2:] == (6, 3, 3, [""], [(7, 22)], "Süß: ! red green.", True)


def test_sharded_benchmark_matches_single_automaton_result(spark):
    rng = random.Random(1)
    items = [
        (str(i), " ".join(rng.choices("abcd", k=rng.randint(3, 14)))) for i in range(9)
    ]
    texts = list(enumerate(" ".join(rng.choices("abcde", k=60)) for _ in range(30)))
    docs = table(spark, DOCS, texts).coalesce(1)
    benchmark = table(spark, ITEMS, items)
    unsharded_rows = collect_sorted_rows(decontaminate(docs, benchmark, 5, 0.6))
    assert (
        collect_sorted_rows(
            decontaminate(docs, benchmark, 5, 0.6, max_automaton_text=250)
        )
        == unsharded_rows
    )
    for _, text, _, n_hit, _, item_ids, _, clean_text, _ in unsharded_rows:
        words, expected_positions, expected_ids = find_overlap(text, items, 5, 0.6)
        assert (n_hit, item_ids) == (len(expected_positions), expected_ids)
        assert clean_text.split() == [
            word
            for position, word in enumerate(words)
            if position not in expected_positions
        ]


def test_items_with_very_short_words_are_grouped_by_word_count(spark):
    def count_groups(text):
        items = table(spark, ITEMS, [("1", text), ("2", text)])
        return len(list(decontamination._item_groups(items, 600)))

    assert (count_groups("süßer " * 25), count_groups("a " * 100)) == (1, 2)

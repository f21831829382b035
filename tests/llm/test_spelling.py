"""The words in this file, and their misspellings, are made up for the tests."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridespan.llm import spelling
from ridespan.llm.edit_scan import SortedLists
from ridespan.llm.spelling import group_spellings
from ridespan.operators import joins
from tests.helpers import table, collect_sorted_rows
from tests.llm.brute_force import is_one_edit_apart, group_spelling_variants


def documents(spark, word_counts):
    return table(
        spark, "text string", [(f"{word}, " * n,) for word, n in word_counts.items()]
    )


def one_list(size):
    return st.sets(
        st.text("abé", min_size=size, max_size=size + 1), min_size=1, max_size=40
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(1, 4).flatmap(one_list), min_size=1, max_size=3))
def test_edit_scan_matches_brute_force_within_each_block(blocks):
    entries = [
        (block_id, word)
        for block_id, words in enumerate(blocks)
        for word in sorted(words)
    ]
    block_ids, words = zip(*entries)
    query_indices = [
        i
        for i, word in enumerate(words)
        if len(word) == min(map(len, blocks[block_ids[i]]))
    ]
    block_offsets = np.cumsum([0, *map(len, blocks)])[:-1]
    steps = SortedLists(words, block_offsets).one_edit_from(np.array(query_indices))
    assert sorted(match for step in steps for match in zip(*step)) == [
        (query_index, i, word.startswith(words[query_index]))
        for query_index in query_indices
        for i, word in enumerate(words)
        if block_ids[i] == block_ids[query_index]
        and is_one_edit_apart(word, words[query_index])
    ]


def test_edit_scan_skips_range_with_prefix_two_edits_away():
    words = [
        "aaaaaa",
        *(f"bb{''.join(suffix)}" for suffix in product("abcdef", repeat=4)),
        "caaaaa",
    ]
    steps = list(SortedLists(words, np.array([0])).one_edit_from(np.array([0])))
    assert len(steps) == 6 + 2 + 6
    assert [words[i] for _, matches, _ in steps for i in matches] == ["caaaaa"]


@pytest.mark.parametrize("max_broadcast", [joins.MAX_BROADCAST_BYTES, 0])
def test_splitting_oversized_blocks_preserves_all_pairs(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(spelling, "MAX_LIST_WORDS", 12)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast)
    rng = random.Random(1)
    words = (
        "aab" + "".join(rng.choices("abÿ", k=rng.randint(4, 6))) for _ in range(900)
    )
    docs = documents(spark, {word: int(300 ** rng.random() ** 3) + 1 for word in words})
    assert collect_sorted_rows(group_spellings(docs)) == group_spelling_variants(
        row.text for row in docs.collect()
    )


def test_candidate_blocks_do_not_exceed_size_limit(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MAX_LIST_WORDS", 12)
    rows = [("common" + "".join(suffix), 2) for suffix in product("abc", repeat=6)]
    entries = spelling._build_candidate_blocks(
        table(spark, "word string, n bigint", rows)
    )
    assert entries.groupBy("list_hash").count().filter("count > 12").isEmpty()


def test_grouping_requires_frequency_ratio_breaks_ties_by_code_point_and_resolves_roots(
    spark,
):
    chain = [
        "aaaaaaa",
        "baaaaaa",
        "bbaaaaa",
        "bbbaaaaa",
        "bbbcaaaa",
        "bbbccaaa",
        "bbbcccaa",
    ]
    word_counts = {word: 2 * 2**step for step, word in enumerate(chain)}
    word_counts |= {
        "Tiedword": 2,
        "tiedwordé": 4,
        "tiedwordz": 4,
        "nearmiss": 3,
        "nearmist": 5,
    }
    word_counts |= {
        "Élongate": 2,
        "élongate": 2,
        "x" * 3000: 2,
        "x" * 3001: 4,
        "onceonly": 1,
        "short": 9,
    }
    docs = documents(spark, word_counts)
    actual = collect_sorted_rows(group_spellings(docs, ratio=2))
    assert actual == group_spelling_variants(
        (row.text for row in docs.collect()), ratio=2
    )
    assert ("aaaaaaa", "baaaaaa", "bbbcccaa", 2, 1, 4) in actual
    assert ("tiedword", "tiedwordz", "tiedwordz", 2, 2, 4) in actual
    assert ("nearmiss", None, "nearmiss", 3, 1, None) in actual


@pytest.mark.parametrize("texts", [[], [None, "", "no long word"]])
def test_returns_no_rows_without_eligible_words(spark, texts):
    assert group_spellings(table(spark, "text string", zip(texts))).collect() == []

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridespan.llm import anchors, queries
from ridespan.llm.suffix_array import longest_previous_factors, previous_smaller
from tests.helpers import table
from tests.llm.brute_force import sha256


@settings(deadline=None, database=None)
@given(st.integers(0, 40).flatmap(lambda n: st.permutations(range(n))))
def test_previous_smaller_values(values):
    expected = [
        max((j for j in range(i) if values[j] < v), default=-1)
        for i, v in enumerate(values)
    ]
    assert previous_smaller(np.array(values, int)).tolist() == expected


@settings(deadline=None, database=None)
@given(st.lists(st.text("\0aÿ", max_size=12), max_size=5))
def test_longest_previous_factors_match_brute_force(texts):
    encoded_texts = [text.encode("latin-1") for text in texts]
    suffixes = [
        encoded[start:] for encoded in encoded_texts for start in range(len(encoded))
    ]
    text = np.frombuffer(b"".join(encoded_texts), np.uint8)
    lengths = np.array(list(map(len, suffixes)))
    assert longest_previous_factors(text, np.arange(len(text)), lengths).tolist() == [
        max(
            (
                len(os.path.commonprefix([suffix, previous]))
                for previous in suffixes[:i]
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]

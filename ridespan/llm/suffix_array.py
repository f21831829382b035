"""Longest previous factors from a suffix array (Crochemore and Ilie, 2008).

Among the suffixes that start earlier in the text, the one with the longest common prefix (LCP)
with a given suffix is its previous or next smaller value in the suffix array.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or -1 if there is none."""
    # Sparse table with a leading sentinel: level k holds the minimum of the 2**k elements ending
    # at each index.
    levels = [np.concatenate([[-1], values]).astype(np.int32)]
    while 2 ** len(levels) <= len(values):
        prev, step = levels[-1], 2 ** (len(levels) - 1)
        levels.append(
            np.concatenate([prev[:step], np.minimum(prev[step:], prev[:-step])])
        )
    indices = np.arange(len(values))
    for level in reversed(range(len(levels))):
        indices -= (levels[level][indices] >= values) * 2**level
    return indices - 1


def _common_prefixes(rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    mismatches = rows != other_rows
    mismatches[:, -1] = True
    return mismatches.argmax(axis=1)


def longest_previous_factors(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each suffix's maximum LCP length with any suffix listed before it.

    A suffix is ``text[start:start + length]``. Suffixes are sorted as rows of a matrix, which suits
    a generalised text made up of many short sequences.
    """
    if not len(starts):
        return np.zeros(0, np.int64)
    width = int(lengths.max())
    rows = sliding_window_view(np.pad(text, (0, width + 4)), width + 4)[starts]
    rows *= np.arange(width + 4, dtype=np.int32) < lengths.astype(np.int32)[:, None]
    # The length breaks ties between padding and real zero bytes.
    rows[:, width:] = lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
    suffix_array = np.argsort(rows.view(f"V{width + 4}").ravel(), kind="stable")
    rows = rows.take(suffix_array, axis=0)
    lengths = lengths[suffix_array]

    max_lcp = np.zeros(len(starts), np.int64)
    for direction in (slice(None), slice(None, None, -1)):
        nearest = previous_smaller(suffix_array[direction])
        lcp = _common_prefixes(rows[direction], rows[direction][nearest])
        lcp = np.minimum(
            lcp, np.minimum(lengths[direction], lengths[direction][nearest])
        )
        np.maximum.at(max_lcp, suffix_array[direction], np.where(nearest >= 0, lcp, 0))
    return max_lcp

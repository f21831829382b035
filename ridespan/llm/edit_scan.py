"""Find strings at edit distance 1 using banded dynamic programming over a sorted list.

Each query scans the list, computing one edit matrix row per character of the candidate string. Only
the three cells around the diagonal can stay within one edit, so only those are stored. Each
candidate reuses the rows for its common prefix with the previous one. Once every cell in a row
exceeds one edit, no string with that prefix can match, so the query skips the whole range.

All queries in a task advance together using vectorized array operations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Number of sentinel codes between strings. Sentinels never match a character.
_GAP = 2
# Initial band: an out-of-range cell left of the diagonal, then edit distances 0 and 1.
_FIRST_ROW = (2, 0, 1)


class SortedLists:
    """Concatenated lists, each holding distinct, non-empty strings in code-point order.

    ``list_starts`` holds the start index of each list.
    """

    def __init__(self, strings: Sequence[str], list_starts: np.ndarray) -> None:
        self._firsts = list_starts
        self._lengths = np.fromiter(map(len, strings), np.intp, len(strings))
        ends = np.cumsum(self._lengths + _GAP)
        self._starts = ends - self._lengths
        joined = (" " * _GAP).join(["", *strings, ""]).encode("utf-32-le")
        self._codes = np.frombuffer(joined, np.int32).copy()
        self._codes[np.append(0, ends)[:, None] + np.arange(_GAP)] = -1
        self._shared = self._common_prefixes()
        self._next_lower = self._next_lower_prefixes()

    def _common_prefixes(self) -> np.ndarray:
        """Return each string's longest common prefix (LCP) length with its predecessor.

        List boundaries are marked with -1.
        """
        lcp = np.zeros(len(self._starts) + 1, np.intp)
        lcp[self._firsts] = lcp[-1] = -1
        active = np.flatnonzero(lcp == 0)
        while len(active):
            current_codes, previous_codes = self._codes[
                self._starts[np.stack([active, active - 1])] + lcp[active]
            ]
            active = active[(current_codes == previous_codes) & (current_codes >= 0)]
            lcp[active] += 1
        return lcp

    def _next_lower_prefixes(self) -> np.ndarray:
        """For each string, return the index of the next string with a smaller LCP length."""
        lcp = self._shared
        next_smaller = np.arange(1, len(self._shared) + 1)
        active = np.flatnonzero(lcp > 0)
        while len(active := active[lcp[next_smaller[active]] >= lcp[active]]):
            next_smaller[active] = next_smaller[next_smaller[active]]
        return next_smaller

    def _end_of_range(
        self, indices: np.ndarray, prefix_lengths: np.ndarray
    ) -> np.ndarray:
        """For each given string, return the index of the next string not sharing its prefix."""
        indices, active = indices + 1, np.arange(len(indices))
        while len(
            active := active[self._shared[indices[active]] >= prefix_lengths[active]]
        ):
            indices[active] = self._next_lower[indices[active]]
        return indices

    def one_edit_from(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Scan each query's list for strings that differ by one substitution or insertion.

        A query is a string index. Every string in its list must be the same length or one character
        longer. Yields query indices, match indices, and whether the query is a prefix of the match.
        """
        codes = self._codes
        starts = self._starts
        lengths = self._lengths
        # Each query stores its stack of matrix rows at the offsets of its own characters.
        stacks = [np.full(len(codes), distance, np.int8) for distance in _FIRST_ROW]
        candidates = self._firsts[np.searchsorted(self._firsts, queries, "right") - 1]
        depth = np.zeros(len(queries), np.intp)
        while len(queries):
            top, candidate_codes = (
                starts[queries] + depth,
                codes[starts[candidates] + depth],
            )
            left, diagonal, right = (stack[top] for stack in stacks)
            left = np.minimum(left + (codes[top - 1] != candidate_codes), diagonal + 1)
            middle = np.minimum(
                diagonal + (codes[top] != candidate_codes), np.minimum(left, right) + 1
            )
            top += 1
            depth += 1
            right = np.minimum(right + (codes[top] != candidate_codes), middle + 1)
            for stack, cells in zip(stacks, (left, middle, right)):
                stack[top] = cells

            should_prune = np.minimum(np.minimum(left, middle), right) > 1
            completed = np.flatnonzero(~should_prune & (depth == lengths[candidates]))
            is_longer = depth[completed] > lengths[queries[completed]]
            is_match = np.where(is_longer, left[completed], middle[completed]) == 1
            matched = completed[is_match]
            yield queries[matched], candidates[matched], is_longer[is_match] & (
                diagonal[matched] == 0
            )

            pruned = np.flatnonzero(should_prune)
            candidates[pruned] = self._end_of_range(candidates[pruned], depth[pruned])
            candidates[completed] += 1
            for advanced in (pruned, completed):
                depth[advanced] = self._shared[candidates[advanced]]
            if depth.min() < 0:
                active = np.flatnonzero(depth >= 0)
                queries = queries[active]
                candidates = candidates[active]
                depth = depth[active]

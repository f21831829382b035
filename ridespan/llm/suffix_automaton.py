"""A generalised suffix automaton that accepts every substring of the input sequences.

Symbols are non-negative integers, and sequence ``i`` is ``symbols[bounds[i]:bounds[i + 1]]``.
States and transitions are stored in flat arrays, so millions of them can be broadcast and held in
memory by every task.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, insort

import numpy as np

from ridespan.llm.arrays import expand_ranges, find_sorted

# No transition targets the root, so it doubles as the sentinel for a missing transition.
ROOT = 0
# A transition is packed into one integer: the target state in these low bits, the symbol above.
_STATE_BITS = 32
_TARGET_MASK = 2**_STATE_BITS - 1
_NO_MOVE, _SEVERAL_MOVES = -1, -2


class SuffixAutomaton:
    """A suffix automaton whose states each represent the substrings with the same end positions.

    These are the suffixes of the state's longest substring (of length ``depth[state]``) that are
    longer than those of its suffix link, ``link[state]``. A state's sorted transitions are
    ``transitions[offsets[state]:offsets[state + 1]]``.
    """

    def __init__(
        self,
        link: np.ndarray,
        depth: np.ndarray,
        offsets: np.ndarray,
        transitions: np.ndarray,
    ) -> None:
        self.link, self.depth = link, depth
        self._offsets, self._moves = offsets, transitions
        # Precompute the states one and two symbols from the root; this covers most words in a text.
        symbols, states = np.divmod(transitions[: offsets[1]], 2**_STATE_BITS)
        self._after_one = np.full(symbols.max(initial=0) + 2, ROOT, np.int32)
        self._after_one[symbols] = states
        n_transitions = offsets[states + 1] - offsets[states]
        second_hops = transitions[expand_ranges(offsets[states], n_transitions)]
        self._pairs = (
            np.repeat(symbols, n_transitions) << _STATE_BITS
            | second_hops >> _STATE_BITS
        )
        self._after_two = (second_hops & _TARGET_MASK).astype(np.int32)

    def matches(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each position.

        Matches never cross sequence boundaries, and the symbol -1 matches nothing.
        """
        symbols = np.asarray(symbols, np.int64)
        states = self._after_one[np.minimum(symbols, len(self._after_one) - 1)]
        lengths = (states != ROOT).astype(np.int32)
        can_extend = np.zeros(len(symbols) + 1, bool)
        can_extend[1:-1] = lengths[:-1] & lengths[1:]
        can_extend[bounds] = False
        positions = np.flatnonzero(can_extend)
        pairs = find_sorted(
            self._pairs, symbols[positions - 1] << _STATE_BITS | symbols[positions]
        )
        positions = positions[pairs >= 0]
        pairs = pairs[pairs >= 0]
        states[positions], lengths[positions] = self._after_two[pairs], 2
        self._walk(
            *map(
                memoryview,
                (positions[1:][np.diff(positions) == 1], symbols, states, lengths),
            )
        )
        return states, lengths

    def first_marked(self, marked: np.ndarray) -> np.ndarray:
        """Return each state's nearest marked suffix-link ancestor (inclusive), or the root."""
        nearest = np.where(marked, np.arange(len(marked), dtype=np.int32), self.link)
        nearest[ROOT] = ROOT
        while not np.array_equal(ancestors := nearest[nearest], nearest):
            nearest = ancestors
        return nearest

    def shortened(self, states: np.ndarray, length: int) -> np.ndarray:
        """Map each state to the state for the last ``length`` symbols of its substrings."""
        return self.first_marked(self.depth[self.link] < length)[states]

    def _walk(
        self,
        positions: memoryview,
        symbols: memoryview,
        states: memoryview,
        lengths: memoryview,
    ) -> None:
        """Extend the preceding match at each position, which must be the end of a known bigram."""
        offsets = memoryview(self._offsets)
        transitions = memoryview(self._moves)
        link = memoryview(self.link)
        depth = memoryview(self.depth)
        for position in positions:
            state = states[position - 1]
            length = lengths[position - 1]
            symbol = symbols[position]
            while True:
                stop = offsets[state + 1]
                index = bisect_left(
                    transitions, symbol << _STATE_BITS, offsets[state], stop
                )
                if index < stop and transitions[index] >> _STATE_BITS == symbol:
                    break
                state = link[state]
                length = depth[state]
            states[position], lengths[position] = (
                transitions[index] & _TARGET_MASK,
                length + 1,
            )


class _AutomatonBuilder:
    """Builds a suffix automaton with the online algorithm (Blumer et al., 1985).

    For natural-language text most states have a single transition, so a separate array is
    allocated only for states with several.
    """

    def __init__(self) -> None:
        self._link = array("i", [-1])
        self._depth = array("i", [0])
        self._only_move = array("q", [_NO_MOVE])
        self._moves: dict[int, array] = {}

    def extend(self, last: int, symbol: int) -> int:
        """Append ``symbol`` to the sequence ending in state ``last`` and return the next state."""
        if self._follow(last, symbol) != ROOT:
            return self._exact_successor(last, symbol)
        new_state = self._add_state(self._depth[last] + 1, ROOT, _NO_MOVE)
        while last >= 0 and self._follow(last, symbol) == ROOT:
            self._add_move(last, symbol << _STATE_BITS | new_state)
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_successor(last, symbol)
        return new_state

    def finish(self) -> SuffixAutomaton:
        """Flatten the transitions and return the automaton. The builder cannot be reused."""
        single_transitions = np.asarray(self._only_move)
        counts = (single_transitions >= 0).astype(np.int32)
        counts[list(self._moves)] = list(map(len, self._moves.values()))
        transitions = np.repeat(single_transitions, counts)
        packed = b"".join(
            self._moves.pop(state).tobytes() for state in sorted(self._moves)
        )
        transitions[transitions == _SEVERAL_MOVES] = np.frombuffer(packed, np.int64)
        offsets = np.concatenate(
            [[0], np.cumsum(counts, dtype=np.int32)], dtype=np.int32
        )
        return SuffixAutomaton(
            np.asarray(self._link), np.asarray(self._depth), offsets, transitions
        )

    def _add_state(self, depth: int, link: int, single_transition: int) -> int:
        self._depth.append(depth)
        self._link.append(link)
        self._only_move.append(single_transition)
        return len(self._depth) - 1

    def _follow(self, state: int, symbol: int) -> int:
        transition = self._only_move[state]
        if transition == _SEVERAL_MOVES:
            transitions = self._moves[state]
            transition = transitions[
                bisect_left(transitions, symbol << _STATE_BITS, 0, len(transitions) - 1)
            ]
        return (
            transition & _TARGET_MASK if transition >> _STATE_BITS == symbol else ROOT
        )

    def _add_move(self, state: int, transition: int) -> None:
        existing = self._only_move[state]
        self._only_move[state] = transition if existing == _NO_MOVE else _SEVERAL_MOVES
        if existing == _SEVERAL_MOVES:
            insort(self._moves[state], transition)
        elif existing != _NO_MOVE:
            self._moves[state] = array("q", sorted([existing, transition]))

    def _redirect(self, state: int, symbol: int, target: int) -> None:
        if transitions := self._moves.get(state):
            transitions[bisect_left(transitions, symbol << _STATE_BITS)] = (
                symbol << _STATE_BITS | target
            )
        else:
            self._only_move[state] = symbol << _STATE_BITS | target

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the successor on ``symbol`` with depth ``depth[state] + 1``, cloning if needed."""
        target = self._follow(state, symbol)
        depth = self._depth[state] + 1
        if self._depth[target] == depth:
            return target
        clone = self._add_state(depth, self._link[target], self._only_move[target])
        if target in self._moves:
            self._moves[clone] = self._moves[target][:]
        self._link[target] = clone
        while state >= 0 and self._follow(state, symbol) == target:
            self._redirect(state, symbol, clone)
            state = self._link[state]
        return clone


def build_automaton(
    symbols: np.ndarray, bounds: np.ndarray
) -> tuple[SuffixAutomaton, np.ndarray]:
    """Build the automaton and return it with the state of the prefix ending at each symbol."""
    builder, states = _AutomatonBuilder(), array("i")
    for start, stop in zip(bounds, bounds[1:]):
        state = ROOT
        for symbol in memoryview(symbols[start:stop]):
            states.append(state := builder.extend(state, symbol))
    return builder.finish(), np.asarray(states)

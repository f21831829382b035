"""Assign each fixed-length text window a key that depends only on the window's bytes.

The key is the hash of the window's anchor, or minimizer: the short substring with the smallest hash
(Roberts et al., 2004). Adjacent windows usually share an anchor, so they are grouped into runs and
processed together. Identical windows have the same key and never fall in the same run.

For anchors known to be hot keys, each window becomes its own run, keyed by a hash of the full
window. This spreads the skewed windows across keys regardless of the text that follows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from ridespan.llm.arrays import expand_ranges, find_sorted, hash_int64

_SLICE_SIZE = 2**15


class WindowRuns(NamedTuple):
    """Runs of consecutive windows that share a key."""

    key: np.ndarray
    row: np.ndarray
    start: np.ndarray
    """Byte offset of the run's first window within its row's text."""
    n_windows: np.ndarray


def _rolling_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each offset."""
    width = 8 if length >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    while width < length:
        step = min(width, length - width)
        hashes = hash_int64(hashes[:-step]) + hashes[step:]
        width = width + step
    return hash_int64(hashes)


def _anchor_positions(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of ``span`` hashes."""
    position_mask = np.uint64(2**32 - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < span:
        step = min(width, span - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & position_mask).view(np.int64)


def split_window_runs(
    texts: Sequence[bytes], length: int, hot_keys: np.ndarray
) -> Iterator[WindowRuns]:
    """Group all ``length``-byte windows into runs, given the sorted keys of hot anchors."""
    anchor_length = min(32, max(1, length // 3))
    concatenated = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    boundaries = np.concatenate([offsets, offsets - length + 1])
    for slice_start in range(0, len(concatenated) - length + 1, _SLICE_SIZE):
        data = concatenated[slice_start : slice_start + _SLICE_SIZE + length - 1]
        hashes = _rolling_hashes(data, anchor_length)
        anchors = _anchor_positions(hashes, length - anchor_length + 1)
        is_start = np.append(True, anchors[1:] != anchors[:-1])
        is_start[
            boundaries[
                (boundaries >= slice_start) & (boundaries < slice_start + len(is_start))
            ]
            - slice_start
        ] = True

        starts = np.flatnonzero(is_start)
        run_lengths = np.diff(starts, append=len(is_start))
        rows = np.searchsorted(offsets, starts + slice_start, "right") - 1
        keys = hashes[anchors[starts]].view(np.int64)
        in_one_text = starts + slice_start + length <= offsets[rows + 1]
        is_hot = in_one_text & (find_sorted(hot_keys, keys) >= 0)
        is_regular = in_one_text & ~is_hot
        relative_starts = starts + slice_start - offsets[rows]
        yield WindowRuns(
            keys[is_regular],
            rows[is_regular],
            relative_starts[is_regular],
            run_lengths[is_regular],
        )
        if is_hot.any():
            starts = expand_ranges(starts[is_hot], run_lengths[is_hot])
            rows = np.repeat(rows[is_hot], run_lengths[is_hot])
            keys = _rolling_hashes(data, length)[starts].view(np.int64)
            yield WindowRuns(
                keys, rows, starts + slice_start - offsets[rows], np.ones_like(starts)
            )

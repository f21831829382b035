"""Executor-side NumPy utilities shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np


def hash_int64(keys: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers."""
    mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index where any column differs from the previous row."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def sum_values_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the values for each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = run_starts(keys)
    return keys[group_starts], np.add.reduceat(values.take(order, axis=0), group_starts)


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return each element's segment index, for segments ``offsets[i]:offsets[i + 1]``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment ``offsets[i]:offsets[i + 1]``. Empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand each range into its integers and concatenate the results."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them sorted."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > stops[:-1]
    return starts[is_start], stops[np.roll(is_start, -1)]


def find_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    positions = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return np.where(sorted_values[positions] == keys, positions, -1)


def coalesce_arrays(
    batches: Iterable[Sequence[np.ndarray]], target_rows: int
) -> Iterator[list[np.ndarray]]:
    """Coalesce small columnar batches into batches of about ``target_rows`` rows."""
    pending, pending_rows = [], 0
    for batch in batches:
        pending.append(batch)
        pending_rows += len(batch[0])
        if pending_rows >= target_rows:
            merged, pending, pending_rows = (
                [np.concatenate(column) for column in zip(*pending)],
                [],
                0,
            )
            yield merged
    if pending_rows:
        yield [np.concatenate(column) for column in zip(*pending)]

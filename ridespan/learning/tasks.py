"""Executor-side logic for a boosting pass.

Each task streams over its row blocks and keeps only aggregates, whose size depends on the settings.
Tasks are stateless between passes, so Spark can retry them on any executor.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ridespan.learning.settings import Settings
from ridespan.learning.trees import (
    SplitBits,
    Tree,
    find_best_splits,
    histogram,
    assign_nodes,
    predict,
    split_bits,
    to_bins,
)

Batches = Iterator[pa.RecordBatch]
Block = tuple[bool, np.ndarray, np.ndarray]
"""A block of rows: validation flag, binned features, and one residual vector per fit."""
Sums = tuple[tuple[int, int], np.ndarray]
"""Aggregated sums keyed by ``(fit index, tree index)``."""

PACKED_BLOCKS = "is_val boolean, bins binary, residuals binary"
# Sentinel tree index for the squared and absolute errors of the training and validation splits.
ERRORS = -1

_BLOCK_ROWS = 200_000
_GC_OBJECT_THRESHOLD = 30_000
# Filtering out a node's rows is worthwhile once it holds this fraction of all rows.
_SKIP_THRESHOLD = 1 / 3
# Maximum combined depth of trees that share a joint histogram; joint node IDs must fit in a byte.
_JOINT_LEVELS = 6


class FitPassSpec(NamedTuple):
    """The inputs to a boosting pass for one fit."""

    settings: Settings
    widths: Sequence[int]
    """Number of bins per feature."""
    line: int
    """Index of this fit's residual vector within a block."""
    recent: Sequence[Tree]
    """Completed trees not yet applied to the stored residuals."""
    growing: Mapping[int, Tree]
    """Trees that need another level, oldest first, with their current leaf values."""


def _exclude_imports_from_gc() -> None:
    """Freeze tracked objects; a worker's post-task GC scan of imports can outlast the task."""
    if len(gc.get_objects()) > _GC_OBJECT_THRESHOLD:
        gc.freeze()


def _coalesce_batches(batches: Batches) -> Iterator[pa.Table]:
    """Coalesce Arrow batches into tables large enough for efficient vectorized operations."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= _BLOCK_ROWS:
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)


def pack(batches: Batches, borders: Sequence[Sequence[float]]) -> Batches:
    """Bin and serialize ``(is_val, residual, *features)`` rows into blocks, split by ``is_val``."""
    for table in _coalesce_batches(batches):
        is_val, residuals, *features = (column.to_numpy() for column in table.columns)
        bins = to_bins(features, borders)
        for split_flag in np.unique(is_val).tolist():
            mask = is_val == split_flag
            values = (
                [split_flag],
                [bins[:, mask].tobytes()],
                [residuals[mask].tobytes()],
            )
            yield pa.record_batch(list(values), ["is_val", "bins", "residuals"])


def unpack(row: tuple[bool, bytes, bytes]) -> Block:
    """Deserialize a row produced by :func:`pack` into a block."""
    is_val, bins, residuals = row
    residuals = np.frombuffer(residuals)
    return (
        is_val,
        np.frombuffer(bins, np.uint8).reshape(-1, len(residuals)),
        residuals[None],
    )


def enlarged(blocks: Iterable[Block]) -> Iterator[Block]:
    """Concatenate small blocks of the same data split, as found in coalesced partitions."""

    def flush(is_val: bool) -> Block:
        _, bins, residuals = zip(*pending.pop(is_val))
        return is_val, np.hstack(bins), np.hstack(residuals)

    pending = {}
    for block in blocks:
        pending.setdefault(block[0], []).append(block)
        if sum(bins.shape[1] for _, bins, _ in pending[block[0]]) >= _BLOCK_ROWS:
            yield flush(block[0])
    yield from map(flush, list(pending))


def _residuals(block: Block, spec: FitPassSpec, split_bitmap: SplitBits) -> np.ndarray:
    _, bins, stored_residuals = block
    return stored_residuals[spec.line] - predict(bins, spec.recent, split_bitmap)


def catch_up(block: Block, works: Sequence[FitPassSpec]) -> Block:
    """Return the block with updated residuals, one vector per fit."""
    _exclude_imports_from_gc()
    split_bitmap = split_bits(block[1])
    return *block[:2], np.stack(
        [_residuals(block, spec, split_bitmap) for spec in works]
    )


def merge_tree_sums(parts: Iterable[Sums]) -> list[Sums]:
    """Merge partial sums by ``(fit index, tree index)``."""
    totals = {}
    for key, sums in parts:
        totals[key] = totals[key] + sums if key in totals else sums
    return list(totals.items())


def _joint_histograms(
    bins: np.ndarray,
    row_stats: np.ndarray,
    trees: Sequence[Tree],
    bins_per_feature: Sequence[int],
    split_bitmap: SplitBits | None,
) -> Iterator[np.ndarray]:
    """Yield the histograms of consecutive trees from a single scan of the rows.

    Rows are aggregated by their combination of nodes across all trees. Each tree's output is
    constant within a joint node, so it can be subtracted from the sums rather than from each row.
    """
    nodes = np.zeros(len(row_stats), np.uint8)
    for tree in trees:
        nodes = nodes * len(tree.leaves) + assign_nodes(bins, tree.levels, split_bitmap)
    hist = histogram(
        bins,
        row_stats,
        nodes,
        math.prod(len(tree.leaves) for tree in trees),
        bins_per_feature,
    )
    for tree in trees:
        hist = hist.reshape(len(tree.leaves), -1, sum(bins_per_feature))
        yield hist.sum(axis=1)
        hist = hist.sum(axis=0) - np.tensordot(tree.leaves, hist.imag, 1)


def _histograms(
    bins: np.ndarray,
    residuals: np.ndarray,
    spec: FitPassSpec,
    split_bitmap: SplitBits | None = None,
) -> Iterator[np.ndarray]:
    """Yield each growing tree's histogram, built on the residuals of the preceding trees.

    A tree's histogram and leaf values determine the totals over the next tree's nodes. That tree's
    largest node can then be derived by histogram subtraction, so only the other rows are scanned.
    The newest trees have few enough nodes to share a single scan.
    """
    trees = list(spec.growing.values())
    row_stats = residuals + 1j
    root_hist = None
    while sum(len(tree.levels) for tree in trees) > _JOINT_LEVELS:
        levels, leaves, counts = trees.pop(0)
        nodes, n_nodes = assign_nodes(bins, levels, split_bitmap), len(leaves)
        if root_hist is None or counts.max() < _SKIP_THRESHOLD * counts.sum():
            hist = histogram(bins, row_stats, nodes, n_nodes, spec.widths)
        else:
            row_indices = np.flatnonzero(
                nodes != (largest_node := int(counts.argmax()))
            )
            filtered = (
                array.take(row_indices, axis=-1, mode="clip")
                for array in (bins, row_stats, nodes)
            )
            hist = histogram(*filtered, n_nodes, spec.widths)
            hist[largest_node] = root_hist - hist.sum(axis=0)
        yield hist
        row_stats.real -= leaves.take(nodes, mode="clip")
        root_hist = hist.sum(axis=0) - leaves @ hist.imag
    if trees:
        yield from _joint_histograms(bins, row_stats, trees, spec.widths, split_bitmap)


def _block_sums(block: Block, works: Sequence[FitPassSpec]) -> Iterator[Sums]:
    is_val, bins, _ = block
    split_bitmap = split_bits(bins)
    for fit_index, spec in enumerate(works):
        residuals = _residuals(block, spec, split_bitmap)
        errors = np.zeros((2, 2))
        errors[int(is_val)] = residuals @ residuals, np.abs(residuals).sum()
        yield (fit_index, ERRORS), errors
        if not is_val:
            for tree_index, hist in zip(
                spec.growing, _histograms(bins, residuals, spec, split_bitmap)
            ):
                yield (fit_index, tree_index), hist


def partial_sums(blocks: Iterable[Block], works: Sequence[FitPassSpec]) -> list[Sums]:
    """Aggregate each fit's errors and each growing tree's histogram within one partition."""
    _exclude_imports_from_gc()
    return merge_tree_sums(
        part for block in blocks for part in _block_sums(block, works)
    )


def decide(parts: Iterable[Sums], works: Sequence[FitPassSpec]) -> Iterator[tuple]:
    """Reduce partial sums to each tree's next level and node means. Errors are only summed."""
    _exclude_imports_from_gc()
    for (fit_index, tree_index), sums in merge_tree_sums(parts):
        spec = works[fit_index]
        yield (fit_index, tree_index), (
            sums
            if tree_index == ERRORS
            else find_best_splits(sums, spec.widths, spec.settings)
        )

"""NumPy decision tree routines that each task applies to its own block of rows.

Features are stored in ``bins``, a ``uint8`` matrix of shape ``(n_features, n_rows)``.
Bin 0 is reserved for missing values, which therefore sort below all others.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np

from ridespan.learning.settings import SYMMETRIC, Settings

# Sentinel border that no bin exceeds, so the node sends all its rows left.
_NO_SPLIT = 255
_TIE_TOLERANCE = 1e-9
# Up to this depth, per-node row bitmaps are faster than gathering each row's feature value.
_BITWISE_LEVELS = 7
_SPLIT_CACHE_SIZE = 1024
# Minimum rows per cell for a joint histogram of several features to be worthwhile.
_ROWS_PER_CELL = 8

Level = tuple[bytes, bytes]
"""Split features and borders of the nodes at one depth; a single value if all nodes share it."""
SplitBits = Callable[[int, int], np.ndarray]
"""Maps a feature and a border to a packed bitmap of the rows whose bin exceeds the border."""


class Tree(NamedTuple):
    """A complete binary tree. A row goes right if its bin exceeds the node's border."""

    levels: tuple[Level, ...]
    leaves: np.ndarray
    counts: np.ndarray | None = None
    """Number of training rows per leaf. Not required for prediction."""


def to_bins(
    columns: Sequence[np.ndarray], borders: Sequence[Sequence[float]]
) -> np.ndarray:
    """Map values to bin indices using each feature's ascending borders."""
    bins = np.empty((len(columns), len(columns[0])), np.uint8)
    for feature_bins, values, feature_borders in zip(bins, columns, borders):
        feature_bins[:] = np.where(
            np.isnan(values), 0, np.searchsorted(feature_borders, values) + 1
        )
    return bins


def _lookup_by_node(node_values: bytes, nodes: np.ndarray) -> np.ndarray:
    """Look up the byte for each row's node. ``translate`` is twice as fast for one-byte IDs."""
    if nodes.itemsize == 1:
        return np.frombuffer(
            bytearray(nodes).translate(node_values.ljust(256)), np.uint8
        )
    return np.frombuffer(node_values, np.uint8).take(nodes)


def _goes_right(
    bins: np.ndarray, nodes: np.ndarray, features: bytes, borders: bytes
) -> np.ndarray:
    thresholds = _lookup_by_node(borders, nodes) if len(borders) > 1 else borders[0]
    if len(features) > 1:
        return (
            bins[_lookup_by_node(features, nodes), np.arange(len(nodes))] > thresholds
        )
    return bins[features[0]] > thresholds


def split_bits(bins: np.ndarray) -> SplitBits:
    """Return a memoized split evaluator, so nodes and trees with the same split reuse its bitmap."""
    return lru_cache(_SPLIT_CACHE_SIZE)(
        lambda feature, border: np.packbits(bins[feature] > border)
    )


def _right_branch_bitmaps(
    split_bitmap: SplitBits, levels: Sequence[Level]
) -> Iterator[np.ndarray]:
    """Yield a bitmap of the rows that go right at each level, starting from the root."""
    node_masks = np.full((1, 1), 255, np.uint8)
    right = None
    for features, borders in levels:
        if right is not None:
            node_masks = np.hstack([node_masks ^ right, right]).reshape(
                2 * len(right), right.shape[1]
            )
        right = np.array(
            list(
                islice(
                    map(split_bitmap, cycle(features), cycle(borders)), len(node_masks)
                )
            )
        )
        right &= node_masks
        yield np.bitwise_or.reduce(right)


def assign_nodes(
    bins: np.ndarray, levels: Sequence[Level], split_bitmap: SplitBits | None = None
) -> np.ndarray:
    """Return the node that each row reaches after traversing the given levels."""
    nodes = np.zeros(bins.shape[1], np.uint8 if len(levels) <= 8 else np.uint16)
    if any(len(features) > 1 for features, _ in levels[:_BITWISE_LEVELS]):
        for right_bitmap in _right_branch_bitmaps(
            split_bitmap or split_bits(bins), levels[:_BITWISE_LEVELS]
        ):
            nodes += nodes + np.unpackbits(right_bitmap, count=len(nodes))
        levels = levels[_BITWISE_LEVELS:]
    for level in levels:
        nodes += nodes + _goes_right(bins, nodes, *level).view(np.uint8)
    return nodes


def predict(
    bins: np.ndarray, trees: Sequence[Tree], split_bitmap: SplitBits | None = None
) -> np.ndarray:
    """Return the sum of the trees' outputs for each row."""
    total = np.zeros(bins.shape[1])
    split_bitmap = split_bitmap or split_bits(bins)
    for tree in trees:
        total += tree.leaves.take(
            assign_nodes(bins, tree.levels, split_bitmap), mode="clip"
        )
    return total


def _bundle_features(
    bins_per_feature: Sequence[int], max_cells: int
) -> list[list[int]]:
    """Pack features into bundles of up to ``max_cells`` joint bins, using first-fit decreasing."""
    bundles = []
    for feature in sorted(
        range(len(bins_per_feature)), key=lambda feature: -bins_per_feature[feature]
    ):
        for bundle in bundles:
            if (
                math.prod([bins_per_feature[other] for other in bundle])
                * bins_per_feature[feature]
                <= max_cells
            ):
                bundle.insert(0, feature)
                break
        else:
            bundles.append([feature])
    return bundles


def histogram(
    bins: np.ndarray,
    row_stats: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    bins_per_feature: Sequence[int],
) -> np.ndarray:
    """Sum ``row_stats`` into one histogram per node, with the bins of all features concatenated.

    Each row contributes ``residual + 1j``, so one complex addition updates both sum and count. Rows
    are accumulated once per feature bundle, and the bundle's marginals give the per-feature sums.
    """
    max_cells = len(nodes) // _ROWS_PER_CELL
    index_type = np.min_scalar_type(max(max_cells, n_nodes * max(bins_per_feature)))
    nodes = nodes.astype(index_type)
    marginals = [None] * len(bins_per_feature)
    for bundle in _bundle_features(bins_per_feature, max_cells // n_nodes):
        joint_bins = bins[bundle[0]].astype(index_type)
        for feature in bundle[1:]:
            joint_bins = joint_bins * bins_per_feature[feature] + bins[feature]
        hist = np.zeros(
            n_nodes * math.prod(bins_per_feature[feature] for feature in bundle),
            complex,
        )
        np.add.at(hist, joint_bins * n_nodes + nodes, row_stats)
        for feature in bundle[:-1]:
            hist = hist.reshape(bins_per_feature[feature], -1, n_nodes)
            marginals[feature], hist = np.ones(hist.shape[1], complex) @ hist, hist.sum(
                axis=0
            )
        marginals[bundle[-1]] = hist.reshape(-1, n_nodes)
    return np.ascontiguousarray(np.concatenate(marginals).T)


def _argmax_with_tolerance(scores: np.ndarray) -> np.ndarray:
    """Return the argmax, treating rounding differences as ties so summation order has no effect."""
    best = scores.max(axis=-1, keepdims=True)
    return (scores >= best - _TIE_TOLERANCE * np.abs(best)).argmax(axis=-1)


def _collapse_if_constant(values: np.ndarray) -> bytes:
    return bytes(values[: None if np.ptp(values) else 1].tolist())


def find_best_splits(
    hist: np.ndarray, bins_per_feature: Sequence[int], settings: Settings
) -> tuple[Level, np.ndarray, np.ndarray]:
    """Return the level minimizing squared error, with each child's mean residual and row count."""
    bin_to_feature = np.repeat(np.arange(len(bins_per_feature)), bins_per_feature)
    parent = hist[:, : bins_per_feature[0]].sum(axis=1, keepdims=True)
    # Each feature's bins sum to the parent total, so subtract it once per preceding feature.
    left = hist.cumsum(axis=1) - parent * bin_to_feature
    right = parent - left

    def regularized_mean(stats: np.ndarray) -> np.ndarray:
        return stats.real / np.maximum(stats.imag + settings.l2_leaf_reg, 1)

    # Don't subtract the parent's score: if no split has any gain, only rounding error would remain.
    score = left.real * regularized_mean(left) + right.real * regularized_mean(right)
    # With a minimum of at most 1, empty children are harmless and let a level share its split.
    min_leaf_rows = settings.min_data_in_leaf if settings.min_data_in_leaf > 1 else 0
    is_valid = np.minimum(left.imag, right.imag) >= min_leaf_rows
    nodes = np.arange(len(score))
    if settings.grow_policy == SYMMETRIC:
        level_scores = np.where(
            is_valid, score, parent.real * regularized_mean(parent)
        ).sum(axis=0)
        best = np.full(len(score), _argmax_with_tolerance(level_scores))
    else:
        best = _argmax_with_tolerance(np.where(is_valid, score, -np.inf))

    can_split = is_valid[nodes, best]
    features = bin_to_feature[best]
    borders = np.where(
        can_split, best - np.searchsorted(bin_to_feature, features), _NO_SPLIT
    )
    left_child = np.where(can_split, left[nodes, best], parent[:, 0])
    children = np.column_stack([left_child, parent[:, 0] - left_child]).ravel()
    level = _collapse_if_constant(features), _collapse_if_constant(borders)
    return level, regularized_mean(children), children.imag.astype(np.int64)

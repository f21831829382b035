"""An inverted multi-index (Babenko and Lempitsky, 2012) for exact inner-product search.

Each vector is split into two subvectors, each assigned to the nearest centroid in its codebook. A
pair of centroids defines a cell. A subvector's score is at most its centroid's score plus the query
norm times the cluster radius, and the two bounds sum to an upper bound for the cell. A query scans
cells in descending order of bound, and stops with an exact result once the next bound is below the
minimum score that any of its windows still accepts.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

from ridespan.llm.arrays import coalesce_arrays

LOWEST, HIGHEST = -(2**63), 2**63 - 1

_KMEANS_ITERATIONS = 10
# Relative padding on the radii, so that rounding cannot push a bound below a true score.
_TOLERANCE = 1e-9
# Doubles represent integers exactly up to this limit, and multiply much faster than integers.
_MAX_EXACT_DOUBLE_INT = 2**53
_SCORED_PAIRS = 2**18
# The number of cells probed grows by this factor in each search round.
_GROWTH_FACTOR = 4


class Points(NamedTuple):
    """Integer vectors with their ids and labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Points:
        """Return the points at the given rows."""
        return Points(*(column[rows] for column in self))


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors.astype(float), 2, axis=1)


def _nearest_centroids(subvectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (subvectors @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def fit_codebooks(sample: np.ndarray, n_codes: int) -> list[np.ndarray]:
    """Fit up to ``n_codes`` centroids per subspace using k-means with farthest-first seeding."""
    codebooks = []
    for subvectors in _split_subvectors(sample):
        seed_idx = []
        sq_dists = np.full(len(subvectors), np.inf)
        while len(seed_idx) < n_codes and sq_dists.max() > 0:
            seed_idx.append(sq_dists.argmax())
            sq_dists = np.minimum(
                sq_dists, ((subvectors - subvectors[seed_idx[-1]]) ** 2).sum(axis=1)
            )
        centroids = subvectors[seed_idx]
        for _ in range(_KMEANS_ITERATIONS):
            codes = _nearest_centroids(subvectors, centroids)
            centroids = np.stack(
                [subvectors[codes == code].mean(axis=0) for code in np.unique(codes)]
            )
        codebooks.append(centroids)
    return codebooks


def cells_by_bound(
    first: np.ndarray, second: np.ndarray
) -> Iterator[tuple[float, int]]:
    """Yield (summed bound, cell) pairs by descending bound, using the multi-sequence algorithm."""
    rows = np.argsort(-first).tolist()
    columns = np.argsort(-second).tolist()
    first = first[rows].tolist()
    second = second[columns].tolist()
    heap = [(-first[0] - second[0], 0, 0)]
    while heap:
        neg_bound, row, column = heapq.heappop(heap)
        yield -neg_bound, rows[row] * len(columns) + columns[column]
        if column + 1 < len(columns):
            heapq.heappush(heap, (-first[row] - second[column + 1], row, column + 1))
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(heap, (-first[row + 1] - second[0], row + 1, 0))


class ScoreWindows:
    """Tracks the top ``size`` points in each score range (window), with a row of windows per query.

    ``found`` holds the points' window indices (row-major), scores and ids. ``floors`` holds each
    query's minimum score that could still enter one of its windows.
    """

    def __init__(self, lows: np.ndarray, highs: np.ndarray, size: int) -> None:
        self._lows = np.where(lows <= highs, lows, HIGHEST)
        self._highs = highs
        self._size = size
        self._last_ids = np.full(lows.shape, HIGHEST)
        self.found = [np.zeros(0, np.int64)] * 3
        self.floors = self._lows.min(axis=1)

    def offer(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Update each window's top-k (ties by smaller id) and raise full windows' lower bounds."""
        lows = self._lows[query_idx]
        score = scores[:, None]
        meets_cutoff = (score > lows) | (
            (score == lows) & (ids[:, None] <= self._last_ids[query_idx])
        )
        point_idx, window_idx = np.nonzero(
            meets_cutoff & (score <= self._highs[query_idx])
        )
        candidates = (
            query_idx[point_idx] * lows.shape[1] + window_idx,
            scores[point_idx],
            ids[point_idx],
        )
        windows, scores, ids = map(np.append, self.found, candidates)
        order = np.lexsort([ids, -scores, windows])
        ranks = np.arange(len(order)) - np.searchsorted(windows[order], windows[order])
        top_k = order[ranks < self._size]
        kth = order[ranks == self._size - 1]
        self.found = [windows[top_k], scores[top_k], ids[top_k]]
        self._lows.flat[windows[kth]], self._last_ids.flat[windows[kth]] = (
            scores[kth],
            ids[kth],
        )
        self.floors = self._lows.min(axis=1)


class MultiIndex:
    """One task's points, indexed by cell. ``n_scored`` counts the query-point pairs scored."""

    def __init__(
        self, codebooks: list[np.ndarray], points: Points, max_score: float
    ) -> None:
        self._codebooks = codebooks
        self._radii = []
        cells = 0
        for subvectors, centroids in zip(_split_subvectors(points.vectors), codebooks):
            codes = _nearest_centroids(subvectors, centroids)
            radii = np.zeros(len(centroids))
            np.maximum.at(
                radii, codes, np.linalg.norm(subvectors - centroids[codes], axis=1)
            )
            self._radii.append(
                radii + _TOLERANCE * (radii + np.linalg.norm(centroids, axis=1))
            )
            cells = cells * len(centroids) + codes
        order = np.lexsort([points.ids, cells])
        self._numbers = float if max_score < _MAX_EXACT_DOUBLE_INT else np.int64
        self._points = points._replace(
            vectors=points.vectors.astype(self._numbers)
        ).take(order)
        unique_cells, starts, sizes = np.unique(
            cells[order], return_index=True, return_counts=True
        )
        self._rows = dict(
            zip(unique_cells.tolist(), map(slice, starts, starts + sizes))
        )
        self.n_scored = 0

    def search(self, queries: Points, windows: ScoreWindows, same_label: bool) -> None:
        """Fill ``windows`` with same-label or different-label points, excluding self-matches."""
        bounds = [
            subvectors @ centroids.T
            + np.linalg.norm(subvectors, axis=1, keepdims=True) * radii
            for subvectors, centroids, radii in zip(
                _split_subvectors(queries.vectors), self._codebooks, self._radii
            )
        ]
        queries = queries._replace(vectors=queries.vectors.astype(self._numbers))
        cell_iters, n_probes = (
            dict(enumerate(map(cells_by_bound, *bounds))),
            _GROWTH_FACTOR,
        )
        while cell_iters:
            queries_by_cell, min_scores = defaultdict(list), windows.floors.tolist()
            for query, cell_iter in list(cell_iters.items()):
                cells = [
                    cell
                    for bound, cell in islice(cell_iter, n_probes)
                    if bound >= min_scores[query]
                ]
                for cell in self._rows.keys() & cells:
                    queries_by_cell[cell].append(query)
                if len(cells) < n_probes:
                    del cell_iters[query]
            hit_batches = self._visit(queries_by_cell, queries, windows, same_label)
            for hits in coalesce_arrays(hit_batches, _SCORED_PAIRS):
                windows.offer(*hits)
            n_probes *= _GROWTH_FACTOR

    def _visit(
        self,
        queries_by_cell: dict[int, list[int]],
        queries: Points,
        windows: ScoreWindows,
        same_label: bool,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Batch-score each cell for its queries; yield the hits' query indices, scores and ids."""
        for cell, positions in queries_by_cell.items():
            positions = np.array(positions)
            cell_points = self._points.take(self._rows[cell])
            cell_queries = queries.take(positions)
            n_rows = max(1, _SCORED_PAIRS // len(positions))
            for start in range(0, len(cell_points.ids), n_rows):
                points = cell_points.take(slice(start, start + n_rows))
                scores = (cell_queries.vectors @ points.vectors.T).astype(np.int64)
                self.n_scored += scores.size
                query_idx, point_idx = np.nonzero(
                    scores >= windows.floors[positions, None]
                )
                is_not_self = cell_queries.ids[query_idx] != points.ids[point_idx]
                is_match = is_not_self & (
                    (cell_queries.labels[query_idx] == points.labels[point_idx])
                    == same_label
                )
                query_idx = query_idx[is_match]
                point_idx = point_idx[is_match]
                yield positions[query_idx], scores[query_idx, point_idx], points.ids[
                    point_idx
                ]

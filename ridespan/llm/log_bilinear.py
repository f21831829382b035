"""A hierarchical log-bilinear language model (Mnih and Hinton, 2007 and 2008).

The context word vectors are projected linearly to a predicted vector, whose inner products score
each decision on the tree path to the next word. Training uses noise-contrastive estimation (Mnih
and Teh, 2012), while scoring uses an exact softmax at each node.

Words are numbered by descending frequency and split into groups of 32. Each group is a tree node
that chooses among its words and up to 64 child branches, so the cost per token is logarithmic in
the vocabulary size. A group's vectors form a *page*, and a task needs only the pages on the paths
to its own words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ridespan.llm.arrays import expand_ranges, segment_ids, run_starts

GROUP_WORDS, GROUP_BRANCHES = 32, 64
# Parent page of the root group. Holds the start-of-text vector, then the projection matrix.
TOP_PAGE = -1

_INITIAL_SCALE = 0.1
_CACHED_ROWS = 2**10
_CACHE_LINE_BYTES = 64
_SAFE_EXPONENT = 60
_NOISE_BATCHES = 256
_DECAY_FRACTION = 1 / 3
# Adjacent examples share most of their context, so they are shuffled in runs of this length.
_RUN = 8


class WordTree(NamedTuple):
    """The model layout. Vectors have ``width`` elements; an output vector's last one is its bias.

    A page stores word context vectors, then word output vectors, then branch output vectors.
    """

    n_words: int
    context: int
    width: int

    def members(self, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word count and branch count of each given group."""
        n_groups = -(-self.n_words // GROUP_WORDS)
        word_counts = np.clip(self.n_words - pages * GROUP_WORDS, 0, GROUP_WORDS)
        return word_counts, np.clip(
            n_groups - pages * GROUP_BRANCHES - 1, 0, GROUP_BRANCHES
        )

    def bounds(self, pages: np.ndarray) -> np.ndarray:
        """Return the row offsets that delimit the given pages when stacked."""
        n_words, n_branches = self.members(pages)
        sizes = np.where(
            pages == TOP_PAGE, 1 + self.context * self.width, 2 * n_words + n_branches
        )
        return np.append(0, np.cumsum(sizes))

    def pages_for(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the sorted keys of all pages on the paths to the given words."""
        is_used = np.zeros(word_ids.max(initial=0) // GROUP_WORDS + 1, bool)
        is_used[0] = is_used[word_ids // GROUP_WORDS] = True
        levels = [np.flatnonzero(is_used)]
        while levels[-1][-1] != TOP_PAGE:
            levels.append(np.unique((levels[-1] - 1) // GROUP_BRANCHES))
        return np.unique(np.concatenate(levels))

    def new_page(self, page: int, masses: Sequence[float], seed: int) -> np.ndarray:
        """Randomly initialise a page, with probabilities roughly proportional to ``masses``."""
        rng = np.random.default_rng([seed, page - TOP_PAGE])
        if page == TOP_PAGE:
            projection = np.tile(
                np.eye(self.width) / math.sqrt(self.context), (self.context, 1)
            )
            return np.vstack([rng.normal(0, _INITIAL_SCALE, self.width), projection])
        inputs = rng.normal(
            0, _INITIAL_SCALE, (min(len(masses), GROUP_WORDS), self.width)
        )
        outputs = rng.normal(0, _INITIAL_SCALE / 10, (len(masses), self.width))
        outputs[:, -1] = np.log(np.divide(masses, sum(masses)))
        return np.vstack([inputs, outputs])


class LogBilinear:
    """A subset of model pages stacked in ``table``. Words are indexed by context vector row."""

    def __init__(self, tree: WordTree, pages: np.ndarray, table: np.ndarray) -> None:
        self.tree = tree
        self.pages = pages
        self.bounds = tree.bounds(pages)
        self.table = _aligned_copy(table)
        self.mixer = self.table[1 : self.bounds[1]]
        self._n_words, n_branches = tree.members(pages)
        self.first_rivals = self.bounds[:-1] + self._n_words
        self.n_rivals = self._n_words + n_branches
        self._page_of = np.repeat(
            np.arange(len(pages), dtype=np.int32), np.diff(self.bounds)
        )
        parents, branches = np.divmod(pages - 1, GROUP_BRANCHES)
        self._parents = np.searchsorted(pages, parents)
        self._branch_rows = (self.first_rivals + self._n_words)[
            self._parents
        ] + branches
        self.first_group = self.table[self.first_rivals[1] : self.bounds[2]]
        while (pages > GROUP_BRANCHES).any():
            pages = np.where(
                pages > GROUP_BRANCHES, (pages - 1) // GROUP_BRANCHES, pages
            )
        root_branches = (GROUP_WORDS + pages - 1).astype(np.uint8)
        self._first_choices = np.repeat(root_branches, np.diff(self.bounds))
        self._first_choices[self.bounds[1] : self.first_rivals[1]] = np.arange(
            self._n_words[1]
        )

    def examples(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return context and target rows for the texts ``ids[offsets[i]:offsets[i + 1]]``."""
        shifts = np.zeros(self.pages[-1] + 1, np.int32)
        shifts[self.pages[1:]] = self.bounds[1:-1] - self.pages[1:] * GROUP_WORDS
        columns = [
            (ids + _gather_rows(shifts, ids // GROUP_WORDS)).astype(
                np.int32, copy=False
            )
        ]
        for _ in range(self.tree.context):
            columns.append(np.roll(columns[-1], 1))
            columns[-1][offsets[:-1]] = 0
        return np.column_stack(columns[1:]), columns[0]

    def predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated context vectors and predicted vectors (ending in 1 for the bias)."""
        context_vectors = _gather_rows(self.table, contexts).reshape(len(contexts), -1)
        predicted = context_vectors @ self.mixer
        predicted[:, -1] = 1
        return context_vectors, predicted

    def first_choices(self, words: np.ndarray) -> np.ndarray:
        """Return the index of the root output in ``first_group`` that leads to each word."""
        return _gather_rows(self._first_choices, words).astype(np.intp)

    def later_choices(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield example indices, page indices and target rows for non-root decisions, bottom-up."""
        example_idx = np.flatnonzero(words >= self.bounds[2])
        words = words[example_idx]
        pages = _gather_rows(self._page_of, words).astype(np.intp)
        targets = words + self._n_words[pages]
        while len(example_idx):
            yield example_idx, pages, targets
            remaining = np.flatnonzero(self._parents[pages] > 1)
            example_idx = example_idx[remaining]
            pages = pages[remaining]
            targets = self._branch_rows[pages]
            pages = self._parents[pages]

    def log_probabilities(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's normalised probability given its context."""
        log_probs = np.empty(len(words))
        predicted = np.empty((len(words), self.tree.width), np.float32)
        for start in range(0, len(words), _CACHED_ROWS):
            chunk = slice(start, start + _CACHED_ROWS)
            predicted[chunk] = self.predict(contexts[chunk])[1]
            logits = predicted[chunk] @ self.first_group.T
            log_probs[chunk] = _log_softmax_at(logits, self.first_choices(words[chunk]))
        for example_idx, pages, targets in self.later_choices(words):
            order = np.argsort(
                pages.astype(np.min_scalar_type(len(self.pages))), kind="stable"
            )
            example_idx = example_idx[order]
            pages = pages[order]
            targets = targets[order]
            log_probs[example_idx] += self._score_by_page(
                predicted, example_idx, pages, targets
            )
        return log_probs

    def _score_by_page(
        self,
        predicted: np.ndarray,
        example_idx: np.ndarray,
        pages: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Score page-sorted decisions: one matmul per page, softmax batched by page size."""
        first_rows = self.first_rivals[pages]
        sizes = self.n_rivals[pages]
        log_probs = []
        chunk_starts = np.union1d(
            run_starts(sizes), np.arange(0, len(pages), _CACHED_ROWS)
        ).tolist()
        for chunk in map(slice, chunk_starts, [*chunk_starts[1:], None]):
            vectors = _gather_rows(predicted, example_idx[chunk])
            size = int(sizes[chunk.start])
            logits = np.empty((len(vectors), size), np.float32)
            page_starts = run_starts(pages[chunk])
            spans = pairwise([*page_starts.tolist(), None])
            for row, (start, stop) in zip(
                first_rows[chunk][page_starts].tolist(), spans
            ):
                vectors[start:stop].dot(
                    self.table[row : row + size].T, logits[start:stop]
                )
            log_probs.append(
                _log_softmax_at(logits, targets[chunk] - first_rows[chunk])
            )
        return np.concatenate(log_probs)


def _log_softmax_at(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the log-softmax at each row's target column. Overwrites ``logits``."""
    flat_idx = np.arange(0, logits.size, logits.shape[1]) + targets
    if max(logits.max(), -logits.take(flat_idx).min()) > _SAFE_EXPONENT:
        logits -= logits.max(axis=1, keepdims=True)
    exp_logits = np.exp(logits, out=logits)
    totals = exp_logits @ np.ones(logits.shape[1], np.float32)
    return np.log(exp_logits.take(flat_idx) / totals.astype(float))


class NoiseContrastiveTrainer:
    """Trains a model with AdaGrad to distinguish each target from noise sampled in its group.

    Updates are sparse: a step modifies only the rows it uses, regardless of vocabulary size.
    """

    def __init__(
        self, model: LogBilinear, n_noise: int, rate: float, seed: list[int]
    ) -> None:
        self._model = model
        self._n_noise = n_noise
        self._rate = rate
        self._random = np.random.default_rng(seed)
        self._squares = np.ones(len(model.table), np.float32)
        self._slots = np.zeros(len(model.table), np.int32)
        self._log_noise = np.zeros(len(model.table), np.float32)
        self._lot_of_draw = np.arange(n_noise * _NOISE_BATCHES) // n_noise
        self._deal_lots()

    def changed_rows(self) -> np.ndarray:
        """Return a boolean mask of the table rows updated so far."""
        return self._squares > 1

    def _deal_lots(self) -> None:
        """Build each group's noise table: one slot per output, the rest weighted by exp(bias)."""
        model = self._model
        sizes = self._model.n_rivals[1:]
        rows = expand_ranges(model.first_rivals[1:], sizes)
        offsets = np.append(0, np.cumsum(sizes))
        groups = segment_ids(offsets)
        weights = np.exp(model.table[rows, -1], dtype=float)
        probs = weights / np.bincount(groups, weights)[groups]
        n_slots = (
            np.diff(
                np.rint(np.cumsum(probs * (_NOISE_BATCHES - sizes[groups]))), prepend=0
            )
            + 1
        )
        output_idx = (np.arange(len(rows)) - offsets[groups]).astype(np.uint8)
        self._lots = np.repeat(output_idx, n_slots.astype(np.intp))
        self._log_noise[rows] = np.log(self._n_noise * n_slots / _NOISE_BATCHES)

    def learn(self, contexts: np.ndarray, words: np.ndarray, batch_size: int) -> None:
        """Train for one shuffled epoch, decaying the learning rate at the end for convergence."""
        starts = self._random.permutation(np.arange(0, len(words), _RUN))
        order = starts[:, None] + np.arange(_RUN)
        n_steps = math.ceil(len(words) / batch_size)
        for step, batch in enumerate(
            np.array_split(order[order < len(words)], n_steps)
        ):
            rate = self._rate * min(1, (1 - step / n_steps) / _DECAY_FRACTION) ** 2
            self._step(_gather_rows(contexts, batch), words[batch], rate)

    def _step(self, contexts: np.ndarray, words: np.ndarray, rate: float) -> None:
        model = self._model
        context_vectors, predicted = model.predict(contexts)
        root_targets = model.first_rivals[1] + model.first_choices(words)
        levels = (
            np.arange(len(words)),
            np.ones_like(words),
            root_targets,
        ), *model.later_choices(words)
        example_idx, pages, targets = map(np.concatenate, zip(*levels))
        candidates = np.vstack([targets, self._noise(pages)])
        predicted = _gather_rows(predicted, example_idx)
        vectors = _gather_rows(model.table, candidates)
        logits = np.einsum("cbd,bd->cb", vectors, predicted) - _gather_rows(
            self._log_noise, candidates
        )
        errors = -0.5 - 0.5 * np.tanh(0.5 * logits)
        errors[0] += 1

        grad_predicted, grad_non_root = np.split(
            np.einsum("cb,cbd->bd", errors, vectors), [len(words)]
        )
        _scatter_add_rows(grad_predicted, example_idx[len(words) :], grad_non_root)
        grad_predicted[:, -1] = 0
        self._update(
            candidates, np.einsum("cb,bd->cbd", errors, predicted, out=vectors), rate
        )
        self._update(contexts, grad_predicted @ model.mixer.T, rate)
        self._move(
            1 + np.arange(len(model.mixer)), context_vectors.T @ grad_predicted, rate
        )

    def _noise(self, pages: np.ndarray) -> np.ndarray:
        """Draw noise rows by stratified sampling, for the same expectation with lower variance."""
        draws = self._random.integers(_NOISE_BATCHES, size=(self._n_noise, len(pages)))
        draws += np.arange(self._n_noise)[:, None] * _NOISE_BATCHES
        slots = _gather_rows(self._lot_of_draw, draws) + (pages - 1) * _NOISE_BATCHES
        return self._model.first_rivals[pages] + _gather_rows(self._lots, slots)

    def _update(self, rows: np.ndarray, gradients: np.ndarray, rate: float) -> None:
        """Sum the gradients per table row and apply the update."""
        rows, gradients = rows.ravel().astype(np.intp), gradients.reshape(rows.size, -1)
        # Only one write to each row's slot persists, which deduplicates the rows without a sort.
        positions = self._slots[rows] = np.arange(len(rows), dtype=np.int32)
        canonical = _gather_rows(self._slots, rows)
        unique_idx = np.flatnonzero(canonical == positions)
        dup_idx = np.flatnonzero(canonical != positions)
        _scatter_add_rows(
            gradients,
            canonical[dup_idx].astype(np.intp),
            _gather_rows(gradients, dup_idx),
        )
        self._move(rows[unique_idx], _gather_rows(gradients, unique_idx), rate)

    def _move(self, unique_rows: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        table = self._model.table
        width = gradient.shape[1]
        sum_squares = (
            self._squares[unique_rows]
            + np.einsum("rd,rd->r", gradient, gradient) / width
        )
        self._squares[unique_rows] = sum_squares
        updated = np.einsum("r,rd->rd", rate / np.sqrt(sum_squares), gradient)
        updated += _gather_rows(table, unique_rows)
        # Viewing each row as a single void scalar makes the write twice as fast.
        row_dtype = f"V{table[0].nbytes}"
        table.view(row_dtype).put(unique_rows, updated.view(row_dtype), mode="clip")


def _aligned_copy(table: np.ndarray) -> np.ndarray:
    """Return a cache-aligned float32 copy, so that rows do not straddle two cache lines."""
    buffer = np.empty(table.size + _CACHE_LINE_BYTES, np.float32)
    start = -buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize
    aligned = buffer[start : start + table.size].reshape(table.shape)
    aligned[:] = table
    return aligned


def _gather_rows(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return table.take(rows, axis=0, mode="clip")


def _scatter_add_rows(
    totals: np.ndarray, indices: np.ndarray, rows: np.ndarray
) -> None:
    """Add ``rows`` into ``totals`` at ``indices``. A complex view adds two columns at a time."""
    view_dtype = np.float32 if rows.shape[1] % 2 else np.complex64
    for total, column in zip(totals.view(view_dtype).T, rows.view(view_dtype).T):
        np.add.at(total, indices, column)

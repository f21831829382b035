"""Distributed training of a log-bilinear model stored as a table with one parameter page per row.

Training texts are sharded by content hash, so the model is independent of file layout and cluster
size. In each training period, a subset of the shards each train a local copy of the pages they
need. Spark then averages each vector's updates over the shards that updated it and writes the next
version of the table. A failed task only needs to recompute its own shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, pmod

from ridespan.llm.arrays import expand_ranges
from ridespan.llm.batches import share
from ridespan.llm.log_bilinear import (
    GROUP_BRANCHES,
    GROUP_WORDS,
    TOP_PAGE,
    LogBilinear,
    NoiseContrastiveTrainer,
    WordTree,
)
from ridespan.llm.word_ids import (
    ID_DTYPE,
    OverflowTable,
    to_blobs,
    from_blobs,
    apply_per_shard,
)
from ridespan.operators.split import DRAW, with_unique_draws
from ridespan.session import staged_briefly

# Maximum pages and senders (shards) averaged per task. More senders require additional rounds.
_MERGED_PAGES, _FAN_IN = 128, 128
_SUBTRACTED_ROWS = 2**14
_WEIGHT_DTYPE = np.dtype("<f2")
_UPDATES_SCHEMA = "sender bigint, key bigint, votes binary, change binary"


@dataclass(frozen=True)
class ScorerSettings:
    """Model and training hyperparameters."""

    min_count: int = 5
    """Minimum training occurrences for a word to get its own vectors, regardless of corpus size."""
    context: int = 3
    dimensions: int = 15
    n_noise: int = 2
    """Number of noise samples per decision on a token's tree path."""
    learning_rate: float = 0.1
    batch_tokens: int = 2048
    periods: int = 3
    """Number of model averaging periods. Each trains on a disjoint subset of the shards."""
    shard_tokens: int = 2**21
    """Upper bound on the average tokens per shard, which limits the pages a task loads."""
    max_words: int = 2**21
    """Maximum words whose vectors are broadcast. The rest are joined; scores are unaffected."""
    seed: int = 42


class PagedModel(NamedTuple):
    """The leading pages of a model, which are broadcast to every task."""

    tree: WordTree
    bounds: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, pages_df: DataFrame, tree: WordTree, max_groups: int) -> PagedModel:
        """Collect up to ``max_groups`` groups into a preallocated array, one partition at a time."""
        n_groups = min(max_groups, math.ceil(tree.n_words / GROUP_WORDS))
        offsets = tree.bounds(np.arange(TOP_PAGE, n_groups))
        vectors = np.empty((offsets[-1], tree.width), _WEIGHT_DTYPE)
        row_dtype = _row_dtype(tree)
        for key, page in pages_df.filter(col("key") < max_groups).toLocalIterator(True):
            vectors[offsets[key - TOP_PAGE] : offsets[key - TOP_PAGE + 1]] = (
                np.frombuffer(page, row_dtype)
            )
        return cls(tree, offsets, vectors)

    def opened(
        self, ids: np.ndarray, joined: pa.Table | None
    ) -> tuple[LogBilinear, np.ndarray]:
        """Return a model for ``ids`` and its stored weights. ``joined`` holds overflow pages."""
        # Arrow's pool retains memory freed by the worker's earlier tasks, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
        pages = self.tree.pages_for(ids)
        local_idx = pages[pages - TOP_PAGE < len(self.bounds) - 1] - TOP_PAGE
        weights = self.vectors.take(
            expand_ranges(self.bounds[local_idx], np.diff(self.bounds)[local_idx]), 0
        )
        if joined is not None:
            overflow_weights, _ = from_blobs(
                joined.sort_by("key")["vectors"], _row_dtype(self.tree)
            )
            weights = np.concatenate([weights, overflow_weights])
        return LogBilinear(self.tree, pages, weights), weights


def _row_dtype(tree: WordTree) -> np.dtype:
    return np.dtype((_WEIGHT_DTYPE, (tree.width,)))


def _init_pages(words: DataFrame, tree: WordTree, seed: int) -> DataFrame:
    """Build the initial page table (``key``, ``vectors``) from each word's ``id`` and ``mass``."""
    path = [(f"id div {GROUP_WORDS}", f"id % {GROUP_WORDS}")]
    for _ in tree.pages_for(np.array([tree.n_words - 1]))[1:]:
        position = f"({path[-1][0]} + {GROUP_BRANCHES - 1})"
        parent = f"{position} div {GROUP_BRANCHES} - 1"
        branch = f"{position} % {GROUP_BRANCHES}"
        path.append((parent, f"{GROUP_WORDS} + {branch}"))
    path_sql = ", ".join(
        f"struct({page} AS key, {slot} AS slot)" for page, slot in path
    )
    by_slot = words.selectExpr(f"inline(array({path_sql}))", "mass").groupBy(
        "key", "slot"
    )
    ordered_masses = expr("sort_array(collect_list(struct(slot, mass))).mass AS masses")
    masses_df = (
        by_slot.agg(F.sum("mass").alias("mass")).groupBy("key").agg(ordered_masses)
    )

    @arrow_udf("binary")
    def init_vectors(keys: pa.Array, masses: pa.Array) -> pa.Array:
        pages = map(
            partial(tree.new_page, seed=seed), keys.to_pylist(), masses.to_pylist()
        )
        return pa.array(
            [page.astype(_WEIGHT_DTYPE).tobytes() for page in pages], pa.binary()
        )

    return masses_df.select("key", init_vectors("key", "masses").alias("vectors"))


def _broadcast_model(
    pages_df: DataFrame, tree: WordTree, max_words: int
) -> tuple[Broadcast, OverflowTable | None]:
    """Return a broadcast :class:`PagedModel` of at most ``max_words`` and any overflow pages."""
    max_groups = max_words // GROUP_WORDS
    broadcast = share(pages_df.sparkSession, PagedModel.of(pages_df, tree, max_groups))
    if tree.n_words <= max_groups * GROUP_WORDS:
        return broadcast, None

    def get_overflow_keys(ids: pa.Array) -> np.ndarray:
        required_pages = tree.pages_for(from_blobs(ids)[0])
        return required_pages[required_pages >= max_groups]

    return broadcast, OverflowTable(
        pages_df.filter(col("key") >= max_groups), get_overflow_keys
    )


def _train_shard(
    shared: Broadcast,
    settings: ScorerSettings,
    shard: pa.Table,
    joined: pa.Table | None,
) -> pa.Table:
    """Train on a shard for one pass and return each page's update mask (``votes``) and deltas.

    With a larger vocabulary, a shard touches more pages but its updates to each page are sparser.
    """
    ids, offsets = from_blobs(shard.sort_by(DRAW)["ids"])
    (model, base_weights), shard_id = (
        shared.value.opened(ids, joined),
        shard["shard"][0].as_py(),
    )
    seed = [settings.seed, shard_id]
    trainer = NoiseContrastiveTrainer(
        model, settings.n_noise, settings.learning_rate, seed
    )
    trainer.learn(*model.examples(ids, offsets), settings.batch_tokens)

    update_mask = trainer.changed_rows()
    updated = np.flatnonzero(update_mask)
    deltas = np.empty((len(updated), model.tree.width), _WEIGHT_DTYPE)
    for start in range(0, len(updated), _SUBTRACTED_ROWS):
        chunk = slice(start, start + _SUBTRACTED_ROWS)
        deltas[chunk] = model.table.take(updated[chunk], axis=0) - base_weights.take(
            updated[chunk], axis=0
        )
    blobs = {
        "votes": to_blobs(update_mask.astype(ID_DTYPE), model.bounds),
        "change": to_blobs(deltas, np.searchsorted(updated, model.bounds)),
    }
    sender = pa.repeat(shard_id // settings.periods, len(model.pages))
    return pa.table({"sender": sender, "key": model.pages, **blobs})


def _average_updates(changes: DataFrame, tree: WordTree, n_senders: int) -> DataFrame:
    """Average each vector's deltas over the shards that updated it; others would dilute the mean.

    Deltas may be sparse, omitting all vectors whose update count (``votes``) is zero.
    """

    def average_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("sender")
        (counts, offsets), keys = from_blobs(group["votes"]), group["key"].to_numpy()
        pages, first_idx, page_idx = np.unique(
            keys, return_index=True, return_inverse=True
        )
        out_offsets = np.append(0, np.cumsum(np.diff(offsets)[first_idx]))
        updated = np.flatnonzero(counts)
        rows = expand_ranges(out_offsets[page_idx], np.diff(offsets))[updated]
        counts = counts[updated]
        totals = np.bincount(rows, counts, out_offsets[-1])
        deltas = from_blobs(group["change"], _row_dtype(tree))[0]
        weights = counts.astype(float)
        columns = (
            deltas if len(deltas) == len(updated) else deltas.take(updated, axis=0)
        ).T
        sums = np.stack(
            [np.bincount(rows, column * weights, out_offsets[-1]) for column in columns]
        )
        means = (sums / np.maximum(totals, 1)).T.astype(_WEIGHT_DTYPE)
        blobs = {
            "votes": to_blobs(totals.astype(ID_DTYPE), out_offsets),
            "change": to_blobs(means, out_offsets),
        }
        return pa.table(
            {"sender": pa.repeat(group["lot"][0], len(pages)), "key": pages, **blobs}
        )

    while n_senders > 1:
        sender_bucket = f"sender div {_FAN_IN} AS lot"
        page_bucket = f"key div {_MERGED_PAGES} AS span"
        groups = changes.selectExpr("*", sender_bucket, page_bucket).groupBy(
            "lot", "span"
        )
        changes = groups.applyInArrow(average_group, _UPDATES_SCHEMA)
        n_senders = math.ceil(n_senders / _FAN_IN)
    return changes


def _apply_updates(vectors: pa.Array, votes: pa.Array, changes: pa.Array) -> pa.Array:
    def update_page(page: bytes, votes: bytes | None, deltas: bytes | None) -> bytes:
        if not deltas:
            return page
        update_mask = np.frombuffer(votes, ID_DTYPE) > 0
        rows = np.frombuffer(page, _WEIGHT_DTYPE).reshape(len(update_mask), -1).copy()
        selection = update_mask if len(deltas) < len(page) else slice(None)
        rows[selection] += np.frombuffer(deltas, _WEIGHT_DTYPE).reshape(
            -1, rows.shape[1]
        )
        return rows.tobytes()

    columns = (column.to_pylist() for column in (vectors, votes, changes))
    return pa.array(map(update_page, *columns), pa.binary())


@contextmanager
def trained_model(
    texts: DataFrame, words: DataFrame, n_tokens: int, settings: ScorerSettings
) -> Iterator[tuple[Broadcast, OverflowTable | None]]:
    """Train for one epoch on the texts' ``ids`` and yield the model, staged until the block exits.

    ``words`` has consecutive ``id`` values from 0, each with an integer ``mass`` proportional to
    its initial probability.
    """
    tree = WordTree(words.count(), settings.context, settings.dimensions + 1)
    n_senders = max(1, math.ceil(n_tokens / settings.shard_tokens / settings.periods))
    shard_id = pmod(DRAW, lit(n_senders * settings.periods))
    sharded_df = with_unique_draws(texts.select("ids"), settings.seed).withColumn(
        "shard", shard_id
    )
    with ExitStack() as stack:
        pages_df = stack.enter_context(
            staged_briefly(_init_pages(words, tree, settings.seed))
        )
        for period in range(settings.periods):
            broadcast, overflow = _broadcast_model(pages_df, tree, settings.max_words)
            period_df = sharded_df.filter(col("shard") % settings.periods == period)
            updates_df = apply_per_shard(
                period_df,
                partial(_train_shard, broadcast, settings),
                _UPDATES_SCHEMA,
                overflow,
            )
            joined_df = pages_df.join(
                _average_updates(updates_df, tree, n_senders), "key", "left"
            )
            vectors = arrow_udf(_apply_updates, "binary")(
                "vectors", "votes", "change"
            ).alias("vectors")
            pages_df = stack.enter_context(
                staged_briefly(joined_df.select("key", vectors))
            )
            broadcast.destroy()
        yield _broadcast_model(pages_df, tree, settings.max_words)

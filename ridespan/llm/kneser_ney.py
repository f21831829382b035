"""Interpolated modified Kneser-Ney trigram models, one per language (Chen and Goodman, 1998).

Spark counts every word and trigram in the input. Context totals, continuation counts and discounts
are all derived from these full counts. Because the model scores its own training texts, n-grams
below a fixed minimum count are pruned and their probability mass backs off to the lower order;
otherwise every text would score well on its own n-grams. Nothing else is pruned, regardless of
corpus size or number of languages.

The most frequent words and n-grams are broadcast as sorted hash arrays. Those over the broadcast
limit stay in overflow tables and are joined in (:mod:`ridespan.llm.word_ids`), which does not
affect the scores.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    log2,
    shiftright,
)

from ridespan.llm import packets, word_ids
from ridespan.llm.arrays import (
    find_sorted,
    coalesce_arrays,
    run_starts,
    hash_int64,
    segment_sums,
)
from ridespan.llm.batches import Batches, iter_chunks, map_texts, share
from ridespan.llm.documents import total_text_bytes, with_exclusive_prefix_sum
from ridespan.llm.words import WordBatch, split_words
from ridespan.operators.columns import union_by_name
from ridespan.session import stage_to_parquet, staged_briefly

ORDER = 3

# A word key packs three fields into one long: the language id, the word hash, and a flag bit for
# punctuation-only words.
_LANGUAGE_SHIFT = 54
MAX_LANGUAGES = 2 ** (63 - _LANGUAGE_SHIFT)
# Each language has an id range: these special tokens first, then its words by descending frequency.
_N_MARKERS = 3
START, END, UNKNOWN = range(_N_MARKERS)
# A context packs up to two word ids, most recent last. A unigram's context is its language id.
_WORD_BITS = 32
_GRAM = np.dtype([("context", "<i8"), ("word", "<i4"), ("uses", "<i8")])

# Fallback discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
# Contexts are counted in multiple passes so only one pass's shuffle data is on disk at a time.
_N_PASSES = 3
_BYTES_PER_NEW_WORD = 32
_BUFFER_GRAMS = 2**20
_SLAB_GRAMS = 2**18
_MAX_FILTER_CELLS = 2**23
_LONG_COLUMNS = ["key", "context", "language", "uses", "context_uses", "bucket"]
_SUMMARY_SCHEMA = ", ".join(
    ["role string", *(f"{name} bigint" for name in _LONG_COLUMNS), "packet binary"]
)


@dataclass(frozen=True)
class NgramSettings:
    """Pruning threshold and broadcast limits for the n-gram models."""

    min_count: int = 10
    """Minimum count for a word, bigram or trigram to be stored; 1 gives the unpruned model."""
    max_words: int = 2**22
    max_ngrams: int = 2**22


def _hash_range_ids(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Assign each hash to one of ``n_ranges`` equal-width ranges; ``n_ranges`` is a power of two."""
    return (hashes >> 65 - n_ranges.bit_length()) + n_ranges // 2


class HashArray(NamedTuple):
    """A lookup table of numeric values keyed by sorted 64-bit hashes."""

    hashes: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    """Start offset of each hash range. Hashes are uniform, so few ranges contain more than one."""

    @classmethod
    def of(cls, hashes: pa.Array, values: pa.Array) -> HashArray:
        hashes = hashes.to_numpy()
        values = values.to_numpy()
        sort_order = np.argsort(hashes)
        n_ranges = 2 ** max(len(hashes).bit_length(), 1)
        sizes = np.bincount(_hash_range_ids(hashes, n_ranges), minlength=n_ranges)
        bounds = np.append(0, np.cumsum(sizes)).astype(np.int32)
        return cls(hashes[sort_order], values[sort_order].astype(np.float32), bounds)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or NaN if it is missing."""
        if not len(self.hashes):
            return np.full(len(hashes), np.nan, np.float32)
        indices = self.bounds[_hash_range_ids(hashes, len(self.bounds) - 1)].astype(
            np.intp
        )
        targets = np.minimum(hashes, self.hashes[-1])
        pending = np.flatnonzero(self.hashes.take(indices, mode="clip") < targets)
        while len(pending):
            indices[pending] = next_indices = indices[pending] + 1
            pending = pending.compress(self.hashes[next_indices] < targets[pending])
        is_found = self.hashes.take(indices, mode="clip") == hashes
        return np.where(
            is_found, self.values.take(indices, mode="clip"), np.float32("nan")
        )


class BloomFilter(NamedTuple):
    """A size-capped blocked Bloom filter that sets three bits in one 64-bit cell per key."""

    cells: np.ndarray

    @classmethod
    def of(cls, table: DataFrame) -> BloomFilter:
        cells = np.zeros(min(table.count() // 4 + 1, _MAX_FILTER_CELLS), np.int64)
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (0, 6, 12)
        )
        groups = table.groupBy(expr(f"pmod(shiftright(key, 18), {len(cells)})"))
        indices, values = groups.agg(expr(f"bit_or({mask})")).toArrow().columns
        cells[indices.to_numpy()] = values.to_numpy()
        return cls(cells)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        masks = np.bitwise_or.reduce(
            [1 << (keys >> shift & 63) for shift in (0, 6, 12)]
        )
        return self.cells[(keys >> 18) % len(self.cells)] & masks == masks


class LanguageStats(NamedTuple):
    """Per-language vocabulary statistics and the corpus token count."""

    starts: np.ndarray
    """The first id of each language, followed by the total number of ids."""
    n_unknown: np.ndarray
    """Number of distinct words that share the ``UNKNOWN`` probability in each language."""
    n_tokens: int

    def of(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, ids, "right") - 1


class Vocabulary(NamedTuple):
    """The broadcast part of the vocabulary."""

    languages: LanguageStats
    keys: np.ndarray
    ids: np.ndarray
    """The id for each sorted key, followed by a -1 sentinel for missing keys."""
    is_whole: bool

    def encode(self, words: WordBatch, languages: np.ndarray) -> list[pa.Array]:
        """Encode each text as its word ids plus ``END``; see :func:`word_ids.build_id_columns`."""
        keys, positions = _word_keys(words, languages)
        starts = self.languages.starts
        ids = self.ids[find_sorted(self.keys, keys)]
        unmatched = np.flatnonzero((ids < 0)[positions] & (not self.is_whole))
        ids = np.where(ids < 0, starts[keys >> _LANGUAGE_SHIFT] + UNKNOWN, ids)
        return word_ids.build_id_columns(
            np.insert(ids[positions], words.bounds[1:], starts[languages] + END),
            words.bounds + np.arange(len(words.bounds)),
            unmatched + np.searchsorted(words.bounds[1:], unmatched, "right"),
            keys[positions[unmatched]],
        )


def _context_keys(contexts: np.ndarray, order: int) -> np.ndarray:
    """Hash contexts into the lookup keys for their backoff weights."""
    tagged = contexts if order == ORDER else ~(contexts | order << _WORD_BITS)
    return hash_int64(hash_int64(tagged)).view(np.int64)


def _ngram_keys(context_keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Hash n-grams into the lookup keys for their discounted probabilities."""
    return hash_int64(hash_int64(hash_int64(context_keys + ids + 1))).view(np.int64)


def _contexts_by_order(
    contexts: np.ndarray, language_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the context keys of the given trigrams for each order, lowest first."""
    for order, order_contexts in enumerate(
        (language_ids, contexts % 2**_WORD_BITS, contexts), start=1
    ):
        yield _context_keys(order_contexts, order)


def _entry_keys(
    contexts: np.ndarray, ids: np.ndarray, language_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the backoff keys and probability keys of the given trigrams for each order."""
    for context_keys in _contexts_by_order(contexts, language_ids):
        yield context_keys
        yield _ngram_keys(context_keys, ids)


def _word_keys(
    words: WordBatch, languages: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return packed (language id, lowercased word hash) keys and each word's index into them."""
    distinct, positions = words.distinct()
    lowered = pc.ascii_lower(distinct.view(pa.large_string()))
    is_punctuation = (
        pc.binary_length(pc.ascii_ltrim(lowered, string.punctuation)).to_numpy() == 0
    )
    digests = map(xxhash.xxh3_64_intdigest, lowered.view(distinct.type).to_numpy(False))
    hashes = np.fromiter(digests, np.uint64) >> np.uint64(64 - _LANGUAGE_SHIFT)
    hashes = hashes.astype(np.int64) & ~1 | is_punctuation
    # Nearly all words occur in only one language; occurrences in any other get their own entries.
    language_bits = np.repeat(
        languages.astype(np.int64) << _LANGUAGE_SHIFT, np.diff(words.bounds)
    )
    default_bits = np.zeros(len(hashes), np.int64)
    default_bits[positions] = language_bits
    conflicts = np.flatnonzero(default_bits[positions] != language_bits)
    keys = np.append(
        default_bits | hashes, language_bits[conflicts] | hashes[positions[conflicts]]
    )
    positions[conflicts] = np.arange(len(hashes), len(keys))
    return keys, positions


def _trigrams(
    ids: np.ndarray, bounds: np.ndarray, languages: LanguageStats
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every token's context and id in batches. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""
    columns = [ids]
    start_ids = languages.starts[languages.of(ids[bounds[:-1]])] + START
    for _ in range(ORDER - 1):
        columns.append(np.roll(columns[-1], 1))
        columns[-1][bounds[:-1]] = start_ids
    for offset in range(0, len(ids), _SLAB_GRAMS):
        current, lag1, lag2 = (
            column[offset : offset + _SLAB_GRAMS].astype(np.int64) for column in columns
        )
        yield lag2 << _WORD_BITS | lag1, current


class NgramModel(NamedTuple):
    """The broadcast part of the model built by :func:`build_ngram_model`."""

    languages: LanguageStats
    entries: HashArray
    """Discounted probabilities and backoff weights of all orders. Pass the rest as ``overflow``."""

    def _look_up(self, keys: np.ndarray, overflow: HashArray | None) -> np.ndarray:
        values = self.entries.get(keys)
        return values if overflow is None else np.fmax(values, overflow.get(keys))

    def absent_keys(
        self, texts: word_ids.Blobs, bloom_filter: BloomFilter
    ) -> np.ndarray:
        """Return the texts' distinct keys that pass the Bloom filter but are not in ``entries``."""
        missing_keys = []
        for contexts, ids in _trigrams(*word_ids.from_blobs(texts), self.languages):
            for keys in _entry_keys(contexts, ids, self.languages.of(ids)):
                keys = keys[bloom_filter.may_hold(keys)]
                missing_keys.append(keys[np.isnan(self.entries.get(keys))])
        return pc.unique(np.concatenate(missing_keys)).to_numpy()

    def probabilities(
        self, contexts: np.ndarray, ids: np.ndarray, overflow: HashArray | None = None
    ) -> np.ndarray:
        """Return each word's probability given the previous two. ``ids`` must not contain ``START``."""
        language_ids = self.languages.of(ids)
        result = (1 / (np.diff(self.languages.starts) - 1))[language_ids]
        for context_keys in _contexts_by_order(contexts, language_ids):
            backoffs = self._look_up(context_keys, overflow)
            # Only a stored context can have stored n-grams.
            matched = np.flatnonzero(~np.isnan(backoffs))
            discounted = self._look_up(
                _ngram_keys(context_keys[matched], ids[matched]), overflow
            )
            result[matched] = (
                np.fmax(discounted, 0) + np.fmin(backoffs[matched], 1) * result[matched]
            )
        return result

    def perplexities(
        self, texts: word_ids.Blobs, overflow: HashArray | None = None
    ) -> np.ndarray:
        """Return each text's perplexity under its language's model, including the end token."""
        (tokens, bounds), languages, surprisals = (
            word_ids.from_blobs(texts),
            self.languages,
            [],
        )
        for contexts, ids in _trigrams(tokens, bounds, languages):
            language_ids = languages.of(ids)
            is_unknown = ids == languages.starts[language_ids] + UNKNOWN
            words_per_id = np.where(is_unknown, languages.n_unknown[language_ids], 1)
            surprisals.append(
                np.log(words_per_id / self.probabilities(contexts, ids, overflow))
            )
        return np.exp(
            segment_sums(np.concatenate(surprisals), bounds) / np.diff(bounds)
        )


def _count_words(batches: Batches) -> Iterator[packets.Sums]:
    for chunk in iter_chunks(batches):
        keys, positions = _word_keys(
            split_words(chunk["text"]), chunk["language"].to_numpy()
        )
        yield keys, np.bincount(positions, minlength=len(keys))


def _sum_ngram_counts(records: packets.Columns) -> packets.Columns:
    """Return the sorted distinct n-grams with their summed counts and any extra columns."""
    contexts, ids, counts, *extras = records
    keys = np.unique(contexts, return_inverse=True)[1] << _WORD_BITS | ids
    sort_order = np.argsort(keys)
    group_starts = run_starts(keys[sort_order])
    contexts, ids, *extras = (
        column[sort_order[group_starts]] for column in (contexts, ids, *extras)
    )
    return [contexts, ids, np.add.reduceat(counts[sort_order], group_starts), *extras]


def _pack_counts(
    contexts: np.ndarray, ids: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    records = _sum_ngram_counts([contexts, ids, np.ones_like(contexts)])
    return packets.pack(records[0], records, _GRAM, n_buckets)


def _count_trigrams(
    languages: LanguageStats, wave: int, n_buckets: int, batches: Batches
) -> Batches:
    def iter_pass_trigrams() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for contexts, ids in _trigrams(
                *word_ids.from_blobs(batch["ids"]), languages
            ):
                in_pass = contexts % _N_PASSES == wave
                yield contexts[in_pass], ids[in_pass]

    return (
        _pack_counts(*chunk, n_buckets)
        for chunk in coalesce_arrays(iter_pass_trigrams(), _BUFFER_GRAMS)
    )


def _summarise(
    known: LanguageStats, order: int, min_count: int, n_buckets: int, batches: Batches
) -> Batches:
    """Aggregate a bucket, which holds all n-grams of its contexts, into rows tagged by ``role``.

    ``kept`` rows are the n-grams left after pruning, ``tally`` rows are the counts of counts for
    1 to 4 occurrences, and ``shorter`` rows are the continuation counts for the next lower order.
    """

    def build_batch(role: str, **columns: np.ndarray) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        null_longs = dict.fromkeys(_LONG_COLUMNS, pa.nulls(size, pa.int64()))
        defaults = {
            "role": pa.repeat(role, size),
            **null_longs,
            "packet": pa.nulls(size, pa.binary()),
        }
        return pa.record_batch(defaults | columns)

    records = [np.zeros(0, _GRAM[name]) for name in _GRAM.names]
    for chunk in coalesce_arrays(packets.unpack(batches, _GRAM), _BUFFER_GRAMS):
        records = _sum_ngram_counts([np.append(*pair) for pair in zip(records, chunk)])
    contexts, ids, counts = records
    language_ids = known.of(ids)
    bounds = np.append(run_starts(contexts), len(contexts))
    context_counts = np.repeat(segment_sums(counts, bounds), np.diff(bounds))
    is_retained = counts >= (min_count if order > 1 else 1)
    context_keys = _context_keys(contexts[is_retained], order)
    yield build_batch(
        "kept",
        key=_ngram_keys(context_keys, ids[is_retained]),
        context=context_keys,
        language=language_ids[is_retained],
        uses=counts[is_retained],
        context_uses=context_counts[is_retained],
    )

    cells, counts_of_counts = np.unique(
        (4 * language_ids + counts - 1)[counts <= 4], return_counts=True
    )
    yield build_batch("tally", key=cells, uses=counts_of_counts)
    if order > 1:
        packed = _pack_counts(
            contexts % 2**_WORD_BITS if order > 2 else language_ids, ids, n_buckets
        )
        yield build_batch("shorter", bucket=packed["bucket"], packet=packed["packet"])


def _estimate_discounts(summary: DataFrame, n_languages: int) -> np.ndarray:
    """Estimate each language's discounts for counts of 1, 2, and 3 or more."""
    counts_of_counts = np.zeros((n_languages, 4))
    for cell, total in (
        summary.filter("role = 'tally'").groupBy("key").sum("uses").collect()
    ):
        counts_of_counts.flat[cell] = total
    counts = np.arange(1, 4)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = counts_of_counts[:, :1] / (
            counts_of_counts[:, :1] + 2 * counts_of_counts[:, 1:2]
        )
        discounts = (
            counts
            - (counts + 1) * ratio * counts_of_counts[:, 1:] / counts_of_counts[:, :-1]
        )
    is_valid = ((discounts > 0) & (discounts < counts)).all(axis=1, keepdims=True)
    return np.where(is_valid, discounts, _DEFAULT_DISCOUNTS)


def _discounted_probabilities(summary: DataFrame, n_languages: int) -> DataFrame:
    """Return the retained n-grams with their discounted conditional probability as ``value``."""
    discounts = lit(_estimate_discounts(summary, n_languages).ravel().tolist())
    discount = discounts[expr("int(3 * language + least(uses, 3) - 1)")]
    probability = (col("uses") - discount) / col("context_uses")
    return summary.filter("role = 'kept'").withColumn("value", probability)


def _entries(shares: DataFrame) -> DataFrame:
    """Return ``key``, ``value``, ``uses`` rows for discounted probabilities and backoff weights."""
    backoffs = shares.groupBy("context").agg(1 - F.sum("value"), F.max("context_uses"))
    return shares.select("key", "value", "uses").union(backoffs)


def _split_for_broadcast(
    entries: DataFrame, capacity: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return up to ``capacity`` of the most frequent entries, and a staged overflow table or None."""
    # Log-scale frequency bins limit the collect to a few hundred rows, regardless of input size.
    frequency_bin = floor(log2("uses") * 8)
    for cutoff, size in sorted(
        entries.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        capacity -= size
        if capacity < 0:
            return entries.filter(frequency_bin > cutoff), stage_to_parquet(
                entries.filter(frequency_bin <= cutoff).drop("uses")
            )
    return entries, None


def build_vocabulary(
    texts: DataFrame, n_languages: int, settings: NgramSettings
) -> tuple[Vocabulary, DataFrame | None]:
    """Assign word ids from rows with ``text`` (bytes) and ``language`` (a zero-based id).

    Words below the minimum count map to ``UNKNOWN``. So do punctuation-only words: a model that
    learned the ``|`` separators in word lists would rate those lists as more likely than prose.
    Words over the broadcast limit are returned as an overflow table of ``key`` and ``id``.
    """
    n_distinct, vocab_sizes = np.zeros((2, n_languages), np.int64)
    n_tokens = texts.count()
    n_buckets = packets.bucket_count(total_text_bytes(texts) // _BYTES_PER_NEW_WORD)
    language_id = shiftright("key", _LANGUAGE_SHIFT)
    frequency = col("uses")
    in_vocab = (frequency >= settings.min_count) & (col("key") % 2 == 0)
    word_counts = packets.sum_by_key(texts, _count_words, n_buckets).toDF("key", "uses")
    with staged_briefly(word_counts) as words:
        totals = words.groupBy(language_id).agg(
            F.sum(frequency), count("*"), count_if(in_vocab)
        )
        for language, n_words, *counts in totals.collect():
            n_tokens += n_words
            n_distinct[language], vocab_sizes[language] = counts
        sort_keys = [language_id, frequency.desc(), "key"]
        ranked = with_exclusive_prefix_sum(
            words.filter(in_vocab), sort_keys, lit(1), "id"
        )
    starts = np.append(0, np.cumsum(vocab_sizes + _N_MARKERS))
    word_ids.check_vocabulary_size(starts[-1])
    indexed = ranked.withColumn("id", col("id") + (language_id + 1) * _N_MARKERS)
    broadcast_words, overflow = _split_for_broadcast(indexed, settings.max_words)
    keys, ids = broadcast_words.select("key", "id").toArrow().sort_by("key").columns
    languages = LanguageStats(starts, n_distinct - vocab_sizes + 1, n_tokens)
    ids = np.append(ids.to_numpy(), -1).astype(np.int32)
    return Vocabulary(languages, keys.to_numpy(), ids, overflow is None), overflow


def build_ngram_model(
    texts: DataFrame, languages: LanguageStats, settings: NgramSettings
) -> tuple[NgramModel, DataFrame | None]:
    """Build the per-language n-gram models from the ``ids`` column of ``texts``.

    Entries over the broadcast limit are returned as an overflow table of ``key`` and ``value``.
    """
    n_buckets = packets.bucket_count(languages.n_tokens)
    with ExitStack() as stack:

        def stage_summary(counts: DataFrame, order: int) -> DataFrame:
            summarise = partial(
                _summarise, languages, order, settings.min_count, n_buckets
            )
            counts = packets.route_packets(counts, _GRAM, n_buckets, _sum_ngram_counts)
            summary = packets.reduce_by_bucket(counts, summarise, _SUMMARY_SCHEMA)
            return stack.enter_context(staged_briefly(summary))

        passes = (
            partial(_count_trigrams, languages, pass_id, n_buckets)
            for pass_id in range(_N_PASSES)
        )
        counts = (
            map_texts(texts.select("ids"), count_fn, packets.PACKET_SCHEMA)
            for count_fn in passes
        )
        summaries = [
            union_by_name(stage_summary(pass_counts, ORDER) for pass_counts in counts)
        ]
        for order in range(ORDER - 1, 0, -1):
            counts = summaries[-1].filter("role = 'shorter'").select("bucket", "packet")
            n_passes = _N_PASSES if order > 1 else 1
            passes = [
                counts.filter(col("bucket") % n_passes == pass_id)
                for pass_id in range(n_passes)
            ]
            summaries.append(
                union_by_name(
                    stage_summary(pass_counts, order) for pass_counts in passes
                )
            )
        discounted = (
            _discounted_probabilities(summary, len(languages.n_unknown))
            for summary in summaries
        )
        entries, overflow = _split_for_broadcast(
            union_by_name(map(_entries, discounted)), settings.max_ngrams
        )
        broadcast_entries = HashArray.of(
            *entries.select("key", "value").toArrow().columns
        )
    return NgramModel(languages, broadcast_entries), overflow


def with_perplexity(
    texts: DataFrame, model: NgramModel, overflow_df: DataFrame | None
) -> DataFrame:
    """Replace each text's ids with a ``perplexity`` column.

    Most n-grams in a text are not stored, so a Bloom filter drops them before the overflow join.
    """
    model_bc = share(texts.sparkSession, model)
    bloom_filter_bc = (
        None
        if overflow_df is None
        else share(texts.sparkSession, BloomFilter.of(overflow_df))
    )

    def get_join_keys(ids: word_ids.Blobs) -> np.ndarray:
        return model_bc.value.absent_keys(ids, bloom_filter_bc.value)

    def compute_perplexities(
        ids: word_ids.Blobs, joined: pa.Table | None
    ) -> np.ndarray:
        overflow_entries = (
            None if joined is None else HashArray.of(joined["key"], joined["value"])
        )
        return model_bc.value.perplexities(ids, overflow_entries)

    overflow = (
        None
        if overflow_df is None
        else word_ids.OverflowTable(overflow_df, get_join_keys)
    )
    n_shards = model.languages.n_tokens // _BUFFER_GRAMS + 1
    return word_ids.with_text_metric(
        texts, "perplexity", compute_perplexities, overflow, n_shards
    )

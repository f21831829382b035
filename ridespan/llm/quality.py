"""Evaluate document quality using count-based heuristics and per-language perplexity.

High perplexity indicates noise. Low perplexity indicates boilerplate or repetitive text.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exp,
    greatest,
    lit,
    log,
    percentile,
)

from ridespan.llm import kneser_ney, word_ids
from ridespan.llm.arrays import segment_ids, hash_int64, segment_sums
from ridespan.llm.batches import annotate, share
from ridespan.llm.documents import Carried, KeepColumns, text_bytes
from ridespan.llm.kneser_ney import MAX_LANGUAGES, NgramSettings
from ridespan.llm.words import WordBatch, split_words
from ridespan.operators.joins import join_lookup
from ridespan.session import stage_to_parquet

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_RESULT_COLUMNS = ["base_failed", "kept", "perplexity", "lower_band", "upper_band"]
_DEDUP_KEY = ["language", "digest"]
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_STEPS_PER_NAT = 1000
_SLOTS = 2**20


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    """Count the words in each text that are covered by a trigram repeated within that text."""
    distinct_words, ids = words.distinct()
    doc_indices = segment_ids(words.bounds)
    # Most trigrams have no collision even in a small hash table, so they skip exact comparison.
    hashes = doc_indices[:-2]
    for column in (ids[:-2], ids[1:-1], ids[2:]):
        hashes = hash_int64(hash_int64(hashes).view(np.int64) + column).view(np.int64)
    slots = hashes & _SLOTS - 1
    starts = np.flatnonzero(
        (doc_indices[:-2] == doc_indices[2:]) & (np.bincount(slots) > 1)[slots]
    )
    # Dictionary-encode after each word to keep the keys collision-free and within int64.
    ngram_ids = doc_indices[starts] * len(distinct_words) + ids[starts]
    for shift in (1, 2):
        keys = pa.array(ngram_ids * len(distinct_words) + ids[starts + shift])
        ngram_ids = keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(ids), bool)
    is_covered[repeat_starts[:, None] + np.arange(3)] = True
    return segment_sums(is_covered, words.bounds)


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_text_counts(contents: list[bytes], words: WordBatch) -> list[np.ndarray]:
    def count_bytes(values: bytes) -> np.ndarray:
        return np.array(
            [len(text) - len(text.translate(None, values)) for text in contents]
        )

    return [
        np.diff(words.bounds),
        segment_sums(words.lengths, words.bounds) - count_bytes(_CONTINUATION_BYTES),
        count_bytes(SYMBOLS),
        np.array([_count_repeated_lines(text) for text in contents]),
        _count_repeated_words(words),
    ]


def _index_languages(docs: DataFrame, min_documents: int) -> tuple[Column, int]:
    """Index frequent languages from 1, and map rare and null languages to 0."""
    name = col("lang").cast("string")
    counts = docs.filter(name.isNotNull()).groupBy(name.alias("name")).count()
    frequent = counts.filter(col("count") >= min_documents).orderBy(
        desc("count"), "name"
    )
    names = [row.name for row in frequent.limit(MAX_LANGUAGES).collect()]
    if len(names) == MAX_LANGUAGES:
        raise ValueError(
            f"Only {len(names) - 1} languages can have a model; raise min_documents"
        )
    position = array_position(lit(names).cast("array<string>"), name)
    return coalesce(position, lit(0)), len(names) + 1


def _deduplicate_texts(df: DataFrame) -> DataFrame:
    """Return the ``ids`` of each language's distinct texts, deduplicating by digest alone."""
    digests = df.groupBy(*_DEDUP_KEY).agg(
        F.min("row").alias("first_row"), count("*").alias("n")
    )
    joined = join_lookup(df, digests.filter("n > 1").drop("n"), _DEDUP_KEY)
    return joined.filter(col("row") == coalesce("first_row", "row")).select("ids")


def _compute_quality_metrics(
    docs: DataFrame, n_languages: int, ngrams: NgramSettings, keep: KeepColumns
) -> DataFrame:
    """Compute counts, ``digest`` and ``perplexity``, and stage them with the ``keep`` columns."""
    texts = docs.select("language", text_bytes().alias("text"))
    vocabulary, overflow_words = kneser_ney.build_vocabulary(texts, n_languages, ngrams)
    broadcast_vocabulary = share(docs.sparkSession, vocabulary)

    def extract_features(chunk: pa.RecordBatch) -> list:
        contents = chunk["text"].to_pylist()
        words = split_words(chunk["text"])
        ids = broadcast_vocabulary.value.encode(words, chunk["language"].to_numpy())
        return [
            *_compute_text_counts(contents, words),
            list(map(xxhash.xxh3_128_digest, contents)),
            *ids,
        ]

    count_fields = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    schema = f"{count_fields}, digest binary, {word_ids.id_schema('bigint')}"
    encoded = annotate(docs, schema, extract_features, keep, language=col("language"))
    with word_ids.staged_ids(encoded, overflow_words) as staged:
        deduplicated = _deduplicate_texts(staged)
        model, overflow_entries = kneser_ney.build_ngram_model(
            deduplicated, vocabulary.languages, ngrams
        )
        return stage_to_parquet(
            kneser_ney.with_perplexity(staged, model, overflow_entries)
        )


def _perplexity_bounds(
    scored: DataFrame, iqr_multiplier: float, min_ratio: float
) -> DataFrame:
    """Compute Tukey's fences on log-perplexity per language, from a histogram of distinct texts."""
    binned_log_perplexity = F.round(log("perplexity") * _STEPS_PER_NAT) / _STEPS_PER_NAT
    distinct_texts = scored.groupBy(*_DEDUP_KEY).agg(
        F.min(binned_log_perplexity).alias("step")
    )
    histogram = distinct_texts.groupBy("language", "step").count()
    quartiles = percentile("step", [0.25, 0.75], col("count"))
    q1, q3 = quartiles[0], quartiles[1]
    margin = greatest(iqr_multiplier * (q3 - q1), lit(math.log(min_ratio)))
    return histogram.groupBy("language").agg(
        exp(q1 - margin).alias("lower_band"), exp(q3 + margin).alias("upper_band")
    )


def evaluate_quality(
    docs: DataFrame,
    iqr_multiplier: float = 1.5,
    min_ratio: float = 2.0,
    min_documents: int = 10,
    keep: KeepColumns = None,
    ngrams: NgramSettings = NgramSettings(),
) -> DataFrame:
    """Add text counts, ``perplexity`` under a model of the document's ``lang``, and ``kept``.

    The counts are ``n_words``, ``word_chars`` (code points), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in repeated
    trigrams). ``base_failed`` flags texts with fewer than 50 words or over half their words
    repeated. The rest are kept if their perplexity is between ``lower_band`` and ``upper_band``,
    inclusive. These bounds lie ``iqr_multiplier`` interquartile ranges beyond the log-perplexity
    quartiles, with a margin of at least a factor of ``min_ratio``, so a corpus of uniform quality
    loses few documents. ``ngrams.min_count`` controls n-gram pruning: 1 retains every n-gram, but
    junk then scores well because the model memorizes it.

    Null or empty text has counts of 0 and fails. Rows whose ``lang`` is null or has fewer than
    ``min_documents`` rows share one model; more than 511 other languages raises ``ValueError``.
    Bounds are null if all of a language's documents fail. Texts are never truncated. Duplicate rows
    and other exact duplicates get the same result. All of them count towards the vocabulary, but
    only one towards the n-grams and bounds, so duplication does not make a text score as
    boilerplate. A passage that dominates many distinct texts does; drop near duplicates first to
    keep one of those texts.
    """
    passthrough = Carried(docs, keep)
    language, n_languages = _index_languages(passthrough.docs, min_documents)
    indexed = passthrough.docs.withColumn("language", language)
    with word_ids.low_disk_usage(docs.sparkSession):
        scored = _compute_quality_metrics(
            indexed, n_languages, ngrams, [*passthrough.columns, "language"]
        )
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    bounds = broadcast(
        _perplexity_bounds(scored.filter(~failed), iqr_multiplier, min_ratio)
    )
    in_bounds = col("perplexity").between(col("lower_band"), col("upper_band"))
    flags = {"base_failed": failed, "kept": ~failed & in_bounds}
    flagged = scored.join(bounds, "language", "left").withColumns(flags)
    return passthrough.result(flagged, [*_COUNT_COLUMNS, *_RESULT_COLUMNS])

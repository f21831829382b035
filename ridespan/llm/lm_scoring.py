"""Document scoring with a neural language model trained on the corpus itself.

1. Spark counts and ranks every token. Each token that meets the minimum training count gets its own
   embeddings, so the model grows with the corpus. Texts are staged once, with ranks as token ids.
2. A log-bilinear model is trained for one epoch (:mod:`ridespan.llm.lm_training`).
3. Words too rare for embeddings split the out-of-vocabulary (OOV) token's probability by their
   counts, which stay in a table with no hot keys. Scores are thus normalised over the whole
   vocabulary.

The driver and the tasks hold only a bounded part of the vocabulary and of the model; see
:mod:`ridespan.llm.word_ids`.
"""

from __future__ import annotations

import hashlib
import math
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, log10, when

from ridespan.llm import word_ids
from ridespan.llm.arrays import segment_sums
from ridespan.llm.batches import Batches, annotate, iter_chunks, map_texts, share
from ridespan.llm.documents import (
    Carried,
    KeepColumns,
    text_bytes,
    with_exclusive_prefix_sum,
)
from ridespan.llm.lm_training import ScorerSettings, trained_model
from ridespan.llm.words import lookup_word_indices, split_words
from ridespan.operators.literals import create_literal_table
from ridespan.session import stage_to_parquet, staged_briefly

SMOOTHING = 0.1
END_TOKEN = b""

_OOV_ID = 0
_MAX_TOKEN_BYTES = 32
# Each chunk scans the whole lexicon once, so chunks are sized to fit an entire batch.
_CHUNK_BYTES = 2**23
_COUNT_BUFFER_ROWS = 2**20
_SCORED_TOKENS = 2**20
_SUMS_SCHEMA = "n_tokens bigint, n_known bigint, log_counts double, log_shares double"
_OUTPUT_COLUMNS = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]


class _Tokens(NamedTuple):
    """A tokenised chunk: each text's lowercased words followed by an end token."""

    distinct: pa.Array
    positions: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Tokens:
        words = split_words(texts, lower=True)
        distinct, positions = words.distinct()
        # Replace long words with their digest. The leading space avoids collisions with real words.
        is_long = pc.greater(pc.binary_length(distinct), _MAX_TOKEN_BYTES)
        if long_words := distinct.filter(is_long).to_pylist():
            digests = [b" " + hashlib.sha256(word).digest() for word in long_words]
            distinct = pc.replace_with_mask(
                distinct, is_long, pa.array(digests, distinct.type)
            )
        return cls(
            pa.concat_arrays([distinct, pa.array([END_TOKEN], distinct.type)]).cast(
                pa.binary()
            ),
            np.insert(positions, words.bounds[1:], len(distinct)),
            words.bounds + np.arange(len(words.bounds)),
        )


class _Lexicon(NamedTuple):
    """The broadcast token lookup. A trailing count and id of 0 are the default for missing tokens."""

    tokens: pa.Array
    counts: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, entries: DataFrame) -> _Lexicon:
        tokens, *numeric_columns = (
            entries.select("key", "train_uses", "id").toArrow().columns
        )
        return cls(
            tokens.combine_chunks(),
            *(np.append(column.to_numpy(), 0) for column in numeric_columns),
        )


def _count_tokens(batches: Batches) -> Batches:
    names = ["key", "uses", "train_uses"]

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by("key", use_threads=False)
        sums = groups.aggregate([("uses", "sum"), ("train_uses", "sum")])
        return sums.rename_columns(names).to_batches(2**16)

    buffer = []
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        tokens = _Tokens.of(chunk["text"])
        is_train = np.repeat(chunk["trains"].to_numpy(False), np.diff(tokens.bounds))
        train_counts = np.bincount(
            tokens.positions[is_train], minlength=len(tokens.distinct)
        )
        buffer.append(
            pa.table(
                [tokens.distinct, np.bincount(tokens.positions), train_counts], names
            )
        )
        if sum(map(len, buffer)) >= _COUNT_BUFFER_ROWS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _encode_chunk(shared: Broadcast, other_mass: float, chunk: pa.RecordBatch) -> list:
    """Return the ``_SUMS_SCHEMA`` columns and token ids for each text.

    Tokens missing from the broadcast lexicon are treated as unseen and corrected later.
    ``log_shares`` sums the log10 of each OOV word's fraction of the OOV probability mass.
    """
    lexicon = shared.value
    tokens = _Tokens.of(chunk["text"])
    lexicon_indices = lookup_word_indices(lexicon.tokens, tokens.distinct)
    counts = lexicon.counts[lexicon_indices]
    ids = lexicon.ids[lexicon_indices].astype(word_ids.ID_DTYPE)
    log_counts = np.log10(counts + SMOOTHING)
    oov_log_probs = (ids == _OOV_ID) * (log_counts - math.log10(other_mass))
    per_token = partial(np.take, indices=tokens.positions, mode="clip")
    summands = map(per_token, (counts > 0, log_counts, oov_log_probs))
    unmatched = np.flatnonzero(per_token(lexicon_indices < 0))
    unmatched_tokens = tokens.distinct.take(tokens.positions[unmatched])
    return [
        np.diff(tokens.bounds),
        *(segment_sums(values, tokens.bounds) for values in summands),
        *word_ids.build_id_columns(
            per_token(ids), tokens.bounds, unmatched, unmatched_tokens
        ),
    ]


def _oov_corrections(
    rows: DataFrame, overflow_words: DataFrame, other_mass: float
) -> DataFrame:
    """Compute corrections to each ``row``'s sums from the actual counts of its non-broadcast tokens."""
    matched = rows.select("row", explode("strays.key").alias("key")).join(
        overflow_words, "key"
    )
    count_delta = log10(1 + col("train_uses") / SMOOTHING)
    oov_delta = when(col("id") == _OOV_ID, count_delta).otherwise(
        math.log10(other_mass / SMOOTHING)
    )
    return matched.groupBy("row").agg(
        count("*").alias("n_found"),
        F.sum(count_delta).alias("count_gain"),
        F.sum(oov_delta).alias("share_gain"),
    )


def _neural_scores(
    shared: Broadcast, texts: word_ids.Blobs, joined: pa.Table | None
) -> np.ndarray:
    """Return the log10 probability of each text's token ids."""
    ids, bounds = word_ids.from_blobs(texts)
    model = shared.value.opened(ids, joined)[0]
    n_batches = len(ids) // _SCORED_TOKENS + 1
    batches = (
        np.array_split(column, n_batches) for column in model.examples(ids, bounds)
    )
    scores = np.concatenate(list(map(model.log_probabilities, *batches)))
    return segment_sums(scores, bounds) / math.log(10)


def score_documents(
    docs: DataFrame,
    is_train: Column,
    settings: ScorerSettings = ScorerSettings(),
    keep: KeepColumns = None,
) -> DataFrame:
    """Train on the rows where ``is_train`` is true, then score every row.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Adds
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two log10
    probabilities of the text: ``base_score`` from a unigram model with add-0.1 smoothing and
    ``score`` from the neural model.

    A null or empty text has only the end token. Identical texts get the same score, and training
    rows are not deduplicated. With no training data, both scores are 0. Long texts are not
    truncated. Words with equal counts are ranked in byte order. The model depends only on the
    training texts, not on their order or partitioning.
    """
    spark = docs.sparkSession
    min_count = max(settings.min_count, 1)
    passthrough = Carried(docs, keep, trains=is_train.eqNullSafe(True))
    texts = passthrough.docs.select(text_bytes().alias("text"), "trains")
    partial_counts = map_texts(
        texts, _count_tokens, "key binary, uses bigint, train_uses bigint"
    )
    sums = [F.sum(name).alias(name) for name in ("uses", "train_uses")]
    train_count = col("train_uses")
    token_id = col("id")
    has_embedding = train_count >= min_count
    with word_ids.low_disk_usage(spark), ExitStack() as stack:
        counts = stack.enter_context(
            staged_briefly(partial_counts.groupBy("key").agg(*sums))
        )
        stats = [
            count_if(train_count > 0),
            count_if(has_embedding),
            F.sum(when(has_embedding, train_count)),
        ]
        n_total, n_train, n_known, n_embeddings, n_embedded_tokens = (
            counts.agg(*sums, *stats).fillna(0).first()
        )
        word_ids.check_vocabulary_size(n_embeddings + 1)
        oov_mass = (
            n_train - n_embedded_tokens + SMOOTHING * (n_known - n_embeddings + 1)
        )

        ranked = with_exclusive_prefix_sum(
            counts.filter(has_embedding), [train_count.desc(), "key"], lit(1), "id"
        )
        embedded = ranked.withColumn("id", token_id + 1)
        vocabulary = embedded.union(
            counts.filter(~has_embedding).withColumn("id", lit(_OOV_ID))
        )
        # The second condition also matches at most max_words tokens and keeps hot keys out of the join.
        is_broadcast = token_id.between(1, settings.max_words) | (
            col("uses") >= n_total / settings.max_words
        )
        overflow_words = vocabulary.filter(~is_broadcast & (train_count > 0))
        lexicon_bc = share(spark, _Lexicon.of(vocabulary.filter(is_broadcast)))
        schema = f"{_SUMS_SCHEMA}, {word_ids.id_schema('binary')}"
        columns = [*passthrough.columns, "trains"]
        encode = partial(_encode_chunk, lexicon_bc, oov_mass)
        encoded = annotate(passthrough.docs, schema, encode, columns, _CHUNK_BYTES)
        embedded_overflow = (
            overflow_words.filter(has_embedding)
            if n_embeddings > settings.max_words
            else None
        )
        rows = stack.enter_context(word_ids.staged_ids(encoded, embedded_overflow))
        lexicon_bc.destroy()

        oov_row = {"id": _OOV_ID, "mass": round(oov_mass / SMOOTHING)}
        words = embedded.select(
            "id", (F.round(train_count / SMOOTHING).cast("long") + 1).alias("mass")
        )
        words = words.union(
            create_literal_table(spark, [oov_row], "id bigint, mass bigint")
        )
        training = trained_model(rows.filter("trains"), words, n_train, settings)
        model_bc, overflow = stack.enter_context(training)
        score_fn = partial(_neural_scores, model_bc)
        n_shards = n_total // settings.shard_tokens + 1
        scored = word_ids.with_text_metric(rows, "neural", score_fn, overflow, n_shards)

        log_mass = math.log10(n_train + SMOOTHING * (n_known + 1))
        scores = {
            "n_known": expr("n_known + nvl(n_found, 0)"),
            "train_tokens": lit(n_train).cast("long"),
            "base_score": expr("log_counts + nvl(count_gain, 0)")
            - col("n_tokens") * log_mass,
            "score": expr("neural + log_shares + nvl(share_gain, 0)"),
        }
        joined = scored.join(
            _oov_corrections(rows, overflow_words, oov_mass), "row", "left"
        )
        result = stage_to_parquet(
            joined.withColumns(scores).select(*passthrough.columns, *_OUTPUT_COLUMNS)
        )
    return passthrough.result(result, _OUTPUT_COLUMNS)

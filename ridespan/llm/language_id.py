"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training is one aggregation over all labelled documents. The model is a matrix of log-probabilities
whose size depends only on the number of languages; scoring is a map with no shuffle.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ridespan.llm.arrays import segment_sums
from ridespan.llm.batches import Batches, annotate, iter_chunks, map_texts, share
from ridespan.llm.documents import KeepColumns, text_bytes

UNDETERMINED = "und"
MAX_MODEL_CELLS = 2**25
MIN_FAMILIARITY = 0.1

_SPACE = ord(" ")
_HASH_FACTOR = np.uint32(0x9E3779B1)
_SLICE_SIZE = 2**16
_MAX_TASK_CELLS = 2**23


class LanguageModel(NamedTuple):
    """Naive Bayes parameters fitted by :func:`train_language_model`."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    """One row per feature and one column per language. The last row is all zeros, for padding."""
    order: int
    feature_bits: int
    entropies: np.ndarray
    """Each language's cross-entropy per n-gram on its own training texts."""


def _normalise_code_points(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase the texts and replace everything except letters and Unicode marks with spaces.

    Returns the code points, the text offsets, and a mask of the texts that contain a letter.
    """
    padded = [f" {text.decode(errors='replace')} " for text in texts.to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    counts = np.bincount(codes)
    char_map = np.full(len(counts), _SPACE, np.uint32)
    for code in np.flatnonzero(counts):
        if unicodedata.category(chr(code))[0] in "LM":
            char_map[code] = ord(chr(code).lower()[0])
    has_letter = np.array([any(map(str.isalpha, text)) for text in padded])
    return char_map[codes], np.cumsum([0, *map(len, padded)]), has_letter


def _extract_features(
    codes: np.ndarray, bounds: np.ndarray, order: int, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sparse text-by-feature matrix in chunks of column indices and row offsets.

    N-grams may span only one word and its surrounding spaces. All others get the padding index
    ``2 ** bits``.
    """
    codes = np.append(codes, np.full(order, _SPACE, np.uint32))
    for start in range(0, bounds[-1], _SLICE_SIZE):
        size = min(_SLICE_SIZE, bounds[-1] - start)
        row_bounds = np.clip(bounds - start, 0, size)
        is_letter = codes[start : start + size + order] != _SPACE
        hashes = np.zeros(size, np.uint32)
        within_word = np.ones(size, bool)
        for offset in range(order):
            hashes = (
                hashes ^ codes[start + offset : start + offset + size]
            ) * _HASH_FACTOR
            if offset < 2:
                is_valid = is_letter[:size] | is_letter[offset : offset + size]
            else:
                is_valid = within_word = (
                    within_word & is_letter[offset - 1 : offset - 1 + size]
                )
            yield np.where(
                is_valid, hashes >> np.uint32(32 - bits), np.uint32(2**bits)
            ), row_bounds


def _count_features(
    batches: Batches, languages: list[str], order: int, bits: int
) -> Batches:
    counts = defaultdict(lambda: np.zeros(2**bits + 1, np.int64))

    def flush() -> Batches:
        while counts:
            language, feature_counts = counts.popitem()
            features = np.flatnonzero(feature_counts[:-1])
            cells = features * len(languages) + languages.index(language)
            yield pa.record_batch({"cell": cells, "uses": feature_counts[features]})

    for chunk in iter_chunks(batches):
        for language in chunk["lang"].unique().to_pylist():
            codes, bounds, _ = _normalise_code_points(
                chunk["text"].filter(pc.equal(chunk["lang"], language))
            )
            for features, _ in _extract_features(codes, bounds, order, bits):
                np.add.at(counts[language], features, 1)
            if len(counts) << bits >= _MAX_TASK_CELLS:
                yield from flush()
    yield from flush()


def train_language_model(
    docs: DataFrame, order: int = 4, feature_bits: int = 17, smoothing: float = 0.01
) -> LanguageModel:
    """Train on all rows with a non-null ``lang`` and at least one letter in ``text``.

    Features are the n-grams of 1 to ``order`` characters, hashed to ``feature_bits`` bits.
    ``smoothing`` is the fraction of each language's probability mass spread uniformly over all
    features, so an unseen n-gram penalises rare and common languages equally. Rows are not
    deduplicated. Raises ``ValueError`` if the model would exceed ``MAX_MODEL_CELLS``; reduce
    ``feature_bits`` in that case.
    """
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled = labelled.select(col("lang").cast("string"), text_bytes().alias("text"))
    max_languages = MAX_MODEL_CELLS >> feature_bits
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"Over {max_languages} languages need feature_bits under {feature_bits}"
        )
    languages = list(doc_counts)

    partial_counts = map_texts(
        labelled,
        lambda batches: _count_features(batches, languages, order, feature_bits),
        "cell bigint, uses bigint",
    )
    cells = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros((2**feature_bits + 1, len(languages)))
    counts.flat[cells["cell"].to_numpy()] = cells["uses"].to_numpy()
    probabilities = counts / np.maximum(counts.sum(axis=0), 1)
    weights = np.log(
        (1 - smoothing) * probabilities + smoothing / 2**feature_bits
    ).astype(np.float32)
    weights[-1] = 0
    n_docs = np.array(list(doc_counts.values()), float)
    log_priors = np.log(n_docs / n_docs.sum())
    entropies = -(probabilities * weights).sum(axis=0)
    return LanguageModel(languages, log_priors, weights, order, feature_bits, entropies)


def _predict(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's most likely language, with its posterior and familiarity score."""
    if not model.languages:
        return np.full(len(texts), UNDETERMINED, object), *np.zeros((2, len(texts)))
    codes, bounds, has_letter = _normalise_code_points(texts)
    scores = np.tile(model.log_priors, (len(texts), 1))
    ngram_counts = np.zeros(len(texts), np.int64)
    for features, row_bounds in _extract_features(
        codes, bounds, model.order, model.feature_bits
    ):
        scores += segment_sums(model.log_likelihoods.take(features, axis=0), row_bounds)
        ngram_counts += segment_sums(features < 2**model.feature_bits, row_bounds)
    best_ids = scores.argmax(axis=1)
    max_scores = scores.max(axis=1)
    posterior = 1 / np.exp(scores - max_scores[:, None]).sum(axis=1)
    cross_entropy = (model.log_priors[best_ids] - max_scores) / np.maximum(
        ngram_counts, 1
    )
    uniform_entropy = model.feature_bits * np.log(2)
    familiarity = (uniform_entropy - cross_entropy) / (
        uniform_entropy - model.entropies[best_ids]
    )
    languages = np.where(
        has_letter, np.array(model.languages, object)[best_ids], UNDETERMINED
    )
    return languages, *np.where(has_letter, [posterior, familiarity], 0.0)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    keep: KeepColumns = None,
    min_familiarity: float = MIN_FAMILIARITY,
) -> DataFrame:
    """Classify each text, adding ``lang_pred``, its posterior ``score``, ``accepted`` and ``familiarity``.

    The posterior only compares the trained languages, so it is often near 1 even for a text in an
    unseen language. Familiarity is the mean log-likelihood per n-gram, scaled so that a language's
    training texts score 1 and the uniform baseline is 0. A text is accepted if it meets both
    thresholds.

    Texts that are null, empty or have no letters get ``und`` with both scores 0 and are rejected,
    as is every text if the model has no languages. Ties go to the language that sorts first. Long
    texts are not truncated.
    """
    model_bc = share(docs.sparkSession, model)

    def classify_chunk(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        languages, scores, familiarity = _predict(model_bc.value, chunk["text"])
        is_confident = (scores >= min_score) & (familiarity >= min_familiarity)
        return (
            languages,
            scores,
            (languages != UNDETERMINED) & is_confident,
            familiarity,
        )

    schema = "lang_pred string, score double, accepted boolean, familiarity double"
    return annotate(docs, schema, classify_chunk, keep)

import math
import re
from collections import Counter, defaultdict
from functools import cache

import pytest

from ridespan.llm import queries
from ridespan.llm.language_id import identify_languages, train_language_model
from tests.helpers import table, collect_sorted_rows
from tests.llm.brute_force import held_out

LABELLED_TEXT_SCHEMA = "text string, lang string"


def test_score_equals_naive_bayes_posterior(spark):
    def extract_ngrams(text):
        padded = [f" {word} " for word in text.split()]
        ngrams = [
            w[i : i + n]
            for w in padded
            for n in (1, 2, 3)
            for i in range(len(w) - n + 1)
        ]
        return [ngram for ngram in ngrams if ngram != " "]

    def joint_probability(training_text, prior):
        ngram_counts = Counter(extract_ngrams(training_text))
        frequencies = (
            ngram_counts[ngram] / ngram_counts.total()
            for ngram in extract_ngrams("ab é")
        )
        return prior * math.prod(
            0.1 * frequency + 0.9 / 2**17 for frequency in frequencies
        )

    rows = [
        ("ab éa", "x"),
        ("Abb, É", "x"),
        ("é ab ba", "y"),
        ("zz", None),
        ("12", "z"),
    ]
    model = train_language_model(
        table(spark, LABELLED_TEXT_SCHEMA, rows), order=3, smoothing=0.9
    )
    assert model.languages == ["x", "y"]
    x = joint_probability("ab éa abb é", 2 / 3)
    y = joint_probability("é ab ba", 1 / 3)
    prediction = identify_languages(
        table(spark, LABELLED_TEXT_SCHEMA, [("AB-é", "unused")]), model, 0.999
    ).first()
    assert prediction[2:5] == (
        "x" if x > y else "y",
        pytest.approx(max(x, y) / (x + y), 1e-4),
        False,
    )


def test_default_model_matches_brute_force_ngram_counts(spark, tiny_dir):
    @cache
    def hash_ngram(ngram):
        value = 0
        for char in ngram:
            value = (value ^ ord(char)) * 0x9E3779B1 % 2**32
        return value >> 15

    def count_features(text):
        words = [f" {word} " for word in re.findall(r"[^\W\d_]+", (text or "").lower())]
        ngrams = (
            w[i : i + n]
            for w in words
            for n in range(1, 5)
            for i in range(len(w) - n + 1)
        )
        return Counter(hash_ngram(ngram) for ngram in ngrams if ngram != " ")

    def log_likelihood(feature_counts, lang):
        weight = 0.99 / features_by_lang[lang].total()
        return sum(
            n * math.log(weight * features_by_lang[lang][i] + 0.01 / 2**17)
            for i, n in feature_counts.items()
        )

    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()
    features_by_doc = {doc.doc_id: count_features(doc.text) for doc in docs}
    features_by_lang = defaultdict(Counter)
    doc_counts = Counter()
    for doc in docs:
        if doc.lang and features_by_doc[doc.doc_id] and not held_out(doc.doc_id, 5):
            features_by_lang[doc.lang].update(features_by_doc[doc.doc_id])
            doc_counts[doc.lang] += 1

    for row in (
        queries.predicted_languages(spark, tiny_dir)
        .filter("lang_pred != 'und'")
        .collect()
    ):
        features = features_by_doc[row.doc_id]
        log_joint = {
            lang: log_likelihood(features, lang) + math.log(doc_counts[lang])
            for lang in features_by_lang
        }
        best_lang = max(log_joint, key=log_joint.get)
        posterior = 1 / sum(
            math.exp(value - log_joint[best_lang]) for value in log_joint.values()
        )
        gains = [
            log_likelihood(c, best_lang) / c.total() + math.log(2**17)
            for c in (features, features_by_lang[best_lang])
        ]
        assert (row.lang_pred, row.score) == (
            best_lang,
            pytest.approx(posterior, abs=1e-3),
        )
        assert row.familiarity == pytest.approx(gains[0] / gains[1], abs=1e-4)


def test_ties_resolve_to_first_language_and_empty_model_predicts_undetermined(spark):
    docs = table(spark, LABELLED_TEXT_SCHEMA, [("same", "b"), ("same", "a")])
    tied_df = identify_languages(docs, train_language_model(docs), keep=[])
    assert collect_sorted_rows(tied_df) == [("a", 0.5, True, pytest.approx(1))] * 2
    undetermined_df = identify_languages(
        docs, train_language_model(docs.limit(0)), keep=[]
    )
    assert collect_sorted_rows(undetermined_df) == [("und", 0.0, False, 0.0)] * 2

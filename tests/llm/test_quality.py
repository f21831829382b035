import math
import random
import string
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from ridespan.llm import kneser_ney, quality, queries
from ridespan.llm.quality import evaluate_quality
from tests.helpers import table
from tests.llm.brute_force import sliding_windows


def compute_reference_perplexities(texts, min_count):
    """Compute modified Kneser-Ney perplexities in memory, pruning counts below ``min_count``."""
    word_counts = Counter(word for text in texts for word in text.split())
    vocabulary = {
        word
        for word in word_counts
        if word_counts[word] >= min_count and word.strip(string.punctuation)
    }
    padded = [
        ["^", "^", *(w if w in vocabulary else "?" for w in t.split()), "$"]
        for t in texts
    ]
    deduplicated = dict(zip(texts, padded)).values()
    counts_by_order = {
        3: Counter(
            ngram for tokens in deduplicated for ngram in sliding_windows(tokens, 3)
        )
    }
    for order in (2, 1):
        counts_by_order[order] = Counter(
            ngram[1:] for ngram in counts_by_order[order + 1]
        )

    discounted_probs = {}
    backoff_weights = defaultdict(lambda: 1.0)
    for order, ngram_counts in counts_by_order.items():
        count_of_counts, context_totals = Counter(ngram_counts.values()), Counter()
        discounts = [0.5, 1.0, 1.5]
        if all(count_of_counts[c] for c in (1, 2, 3)):
            y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            estimated = [
                c - (c + 1) * y * count_of_counts[c + 1] / count_of_counts[c]
                for c in (1, 2, 3)
            ]
            if all(0 < discount < c for c, discount in enumerate(estimated, 1)):
                discounts = estimated
        for ngram, count in ngram_counts.items():
            context_totals[ngram[:-1]] += count
        for ngram, count in ngram_counts.items():
            if order == 1 or count >= min_count:
                discounted_probs[ngram] = (
                    count - discounts[min(count, 3) - 1]
                ) / context_totals[ngram[:-1]]
                backoff_weights[ngram[:-1]] -= discounted_probs[ngram]

    def probability(ngram):
        if not ngram:
            return 1 / (len(vocabulary) + 2)
        return discounted_probs.get(ngram, 0) + backoff_weights[
            ngram[:-1]
        ] * probability(ngram[1:])

    def negative_log_prob(ngram):
        return math.log(
            (len(word_counts) - len(vocabulary) + 1 if ngram[-1] == "?" else 1)
            / probability(ngram)
        )

    return [
        math.exp(np.mean(list(map(negative_log_prob, sliding_windows(tokens, 3)))))
        for tokens in padded
    ]


@pytest.mark.parametrize("n_stored", [0, 1, 2, 5000])
def test_hash_array_returns_stored_values_and_nan_for_missing_keys(n_stored):
    random_hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 9000)
    hashes = np.append([0, -(2**63), 2**63 - 1, -1, 1, 2, 3], random_hashes)
    hash_array = kneser_ney.HashArray.of(
        pa.array(hashes[:n_stored]), pa.array(np.arange(n_stored))
    )
    expected = [i if i < n_stored else math.nan for i in range(len(hashes))]
    np.testing.assert_array_equal(hash_array.get(hashes), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(5000).selectExpr("xxhash64(id) AS key")
    bloom_filter = kneser_ney.BloomFilter.of(keys_df)
    assert bloom_filter.may_hold(keys_df.toArrow()["key"].to_numpy()).all()
    assert (
        bloom_filter.may_hold(
            np.random.default_rng(0).integers(-(2**63), 2**63, 5000)
        ).mean()
        < 0.03
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_default_thresholds_filter_out_word_lists_and_symbol_spam(
    spark, small_dir, scale
):
    data_dir = Path(small_dir).with_name(scale)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    evaluated_pdf = (
        evaluate_quality(docs)
        .where("NOT base_failed")
        .join(labels, "doc_id")
        .toPandas()
    )
    low_quality = evaluated_pdf[evaluated_pdf.quality == 0]
    high_quality = evaluated_pdf[evaluated_pdf.quality == 1]
    for marker in (" | ", "$$$"):
        assert (
            low_quality.kept[low_quality.text.str.contains(marker, regex=False)].mean()
            <= 0.1
        )
    assert high_quality.kept.mean() >= 0.9

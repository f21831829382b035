import math
import random
from collections import Counter
from dataclasses import replace
from itertools import product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from ridespan.llm import lm_scoring, lm_training, queries
from ridespan.llm.batches import BATCH_BYTES, iter_chunks
from ridespan.llm.documents import is_held_out
from ridespan.llm.lm_scoring import score_documents
from ridespan.llm.lm_training import ScorerSettings
from ridespan.llm.log_bilinear import LogBilinear, NoiseContrastiveTrainer, WordTree
from ridespan.operators.split import DRAW
from tests.helpers import table, collect_sorted_rows
from tests.llm.brute_force import held_out, lowercase_ascii, sort_rows, split_words

DOCS_SCHEMA = "doc_id bigint, text string"


def assert_unigram_scores(actual, rows, is_training_doc):
    tokenized_docs = [[*split_words(lowercase_ascii(row[1])), None] for row in rows]
    counts = Counter(
        token
        for row, tokens in zip(rows, tokenized_docs)
        if is_training_doc(row[0])
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = sort_rows(
        (
            row[0],
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        )
        for row, tokens in zip(rows, tokenized_docs)
    )
    columns = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
    actual = sort_rows(tuple(row[column] for column in columns) for row in actual)
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-9
    )


def test_learns_word_order_and_counts_rare_words_outside_lexicon(spark):
    rng = random.Random(5)

    def make_word_sequence(start):
        return [f"w{(start + i) % 12}" for i in range(40)] + [
            f"rare{rng.randrange(200)}"
        ]

    rows = [(i, " ".join(make_word_sequence(i))) for i in range(300)]
    rows += [
        (-1, " ".join(words := make_word_sequence(3))),
        (-2, " ".join(rng.sample(words, len(words)))),
    ]
    settings = ScorerSettings(max_words=32, batch_tokens=64)
    actual = score_documents(
        table(spark, DOCS_SCHEMA, rows).coalesce(2), col("doc_id") >= 0, settings
    )
    actual = sorted(actual.collect())
    assert_unigram_scores(actual, rows, lambda doc_id: doc_id >= 0)
    shuffled, in_order = actual[:2]
    assert shuffled.score < shuffled.base_score < 2 * in_order.score


def test_word_order_affects_scores_for_rare_words_in_large_vocabulary(spark):
    common_texts = [
        " ".join(f"c{i}" for i in range(start, start + 100))
        for start in range(0, 5000, 100)
    ]
    phrase = [f"r{i}" for i in range(200)]
    texts = [f"{text} copy{i}" for i in range(12) for text in common_texts]
    texts += [" ".join([*phrase, f"copy{i}"]) for i in range(9)]
    rows = [*enumerate(texts), (-1, " ".join(phrase)), (-2, " ".join(reversed(phrase)))]
    scored_df = score_documents(
        table(spark, DOCS_SCHEMA, rows).coalesce(2), col("doc_id") >= 0
    )
    backwards, in_order = sorted(scored_df.where("doc_id < 0").collect())
    assert in_order.base_score == pytest.approx(backwards.base_score)
    assert in_order.score > backwards.score + 0.1


def test_scores_match_reference_hierarchical_softmax(spark, tiny_dir, monkeypatch):
    shared_values = []
    original_share = lm_training.share
    monkeypatch.setattr(
        lm_training,
        "share",
        lambda *args: shared_values.append(args[1]) or original_share(*args),
    )
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    scored_rows = score_documents(
        docs, col("doc_id") % 4 > 0, ScorerSettings(min_count=2)
    ).collect()
    tokens_by_doc = {
        row.doc_id: [*split_words(lowercase_ascii(row.text)), ""] for row in scored_rows
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if doc_id % 4
        for token in tokens
    )
    vocabulary = sorted(
        (word for word in counts if counts[word] > 1), key=lambda w: (-counts[w], w)
    )
    word_ids = {word: rank for rank, word in enumerate(vocabulary, start=1)}
    assert len(word_ids) > 32 + 32 * 64
    oov_mass = 0.1 + 1.1 * (len(counts) - len(word_ids))
    context_page, *pages = np.split(
        shared_values[-1].vectors.astype(float), shared_values[-1].bounds[1:-1]
    )

    def probability(predicted, group, slot):
        scores = np.exp(
            pages[group][min(32, len(word_ids) + 1 - 32 * group) :] @ predicted
        )
        parent, branch = divmod(group - 1, 64)
        group_probability = probability(predicted, parent, 32 + branch) if group else 1
        return group_probability * scores[slot] / scores.sum()

    for row in sorted(scored_rows, key=lambda row: row.n_tokens)[:80]:
        history, expected = [context_page[0]] * 3, 0
        for token in tokens_by_doc[row.doc_id]:
            group, slot = divmod(word_ids.get(token, 0), 32)
            predicted = np.append((np.concatenate(history) @ context_page[1:])[:-1], 1)
            oov_factor = 1 if token in word_ids else (counts[token] + 0.1) / oov_mass
            expected += math.log10(oov_factor * probability(predicted, group, slot))
            history = [pages[group][slot], *history[:2]]
        assert row.score == pytest.approx(expected, rel=1e-5)
    total_probability = sum(
        probability(predicted, *divmod(word_id, 32))
        for word_id in range(len(word_ids) + 1)
    )
    assert total_probability == pytest.approx(1)


def test_scores_are_independent_of_partitioning_broadcast_size_and_task_retries(
    spark, small_dir, monkeypatch
):
    def compute_scores(n_partitions, settings):
        docs = spark.read.parquet(f"{small_dir}/documents.parquet").repartition(
            n_partitions
        )
        scores_pdf = score_documents(
            docs, ~is_held_out(10), settings, ["doc_id"]
        ).toPandas()
        return scores_pdf.set_index("doc_id").sort_index()

    def held_out_perplexity(scores_pdf, column):
        scores_pdf = scores_pdf[[held_out(doc_id, 10) for doc_id in scores_pdf.index]]
        return 10 ** (-scores_pdf[column].sum() / scores_pdf.n_tokens.sum())

    def fail_first_attempt(*args):
        if args[2]["shard"][0].as_py() == TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("A failure made up for the test")
        return original_train_shard(*args)

    settings = ScorerSettings(shard_tokens=2**15)
    original_train_shard = lm_training._train_shard
    baseline = compute_scores(2, settings)
    assert held_out_perplexity(baseline, "score") < 0.9 * held_out_perplexity(
        baseline, "base_score"
    )
    monkeypatch.setattr(lm_training, "_train_shard", fail_first_attempt)
    np.testing.assert_allclose(
        compute_scores(32, replace(settings, max_words=500)), baseline, rtol=1e-6
    )


@pytest.mark.parametrize("fan_in", [2, 128])
def test_vector_updates_are_averaged_over_contributing_shards(
    spark, monkeypatch, fan_in
):
    monkeypatch.setattr(lm_training, "_FAN_IN", fan_in)
    rng = np.random.default_rng(0)
    update_counts = rng.integers(2, size=(7, 3, 4), dtype=np.int32)
    deltas = (rng.random((7, 3, 4, 2)) * update_counts[..., None]).astype(np.float16)
    rows = [
        (*index, update_counts[index].tobytes(), deltas[index].tobytes())
        for index in np.ndindex(7, 3)
    ]
    averaged_df = lm_training._average_updates(
        table(spark, lm_training._UPDATES_SCHEMA, rows), WordTree(2, 1, 2), 7
    )
    actual = np.frombuffer(
        b"".join(row[-1] for row in collect_sorted_rows(averaged_df)), np.float16
    )
    expected = (
        deltas.sum(axis=0, dtype=float)
        / np.maximum(update_counts.sum(axis=0), 1)[..., None]
    )
    np.testing.assert_allclose(actual, expected.ravel(), atol=1e-3)


def test_shard_emits_updates_only_for_changed_vectors(spark):
    tree = WordTree(6400, context=3, width=16)
    rng = np.random.default_rng(1)
    bounds = tree.bounds(np.arange(-1, 200))
    vectors = rng.normal(0, 0.1, (bounds[-1], 16)).astype(np.float16)
    model_broadcast = spark.sparkContext.broadcast(
        lm_training.PagedModel(tree, bounds, vectors)
    )
    ids = np.arange(0, 6400, 32, dtype=np.int32)
    shard = pa.table({"ids": [ids.tobytes()], DRAW: [0], "shard": [0]})
    shard_updates = lm_training._train_shard(
        model_broadcast, ScorerSettings(), shard, None
    )
    is_updated = (
        np.frombuffer(b"".join(shard_updates["votes"].to_pylist()), np.int32) > 0
    )
    deltas = np.frombuffer(
        b"".join(shard_updates["change"].to_pylist()), np.float16
    ).reshape(-1, 16)
    assert len(deltas) == is_updated.sum() < len(vectors) / 10

    pages = pa.array([page.tobytes() for page in np.split(vectors, bounds[1:-1])])
    vectors[is_updated] += deltas
    averaged_updates = (
        lm_training._average_updates(spark.createDataFrame(shard_updates), tree, 2)
        .orderBy("key")
        .toArrow()
    )
    for updates in (shard_updates, averaged_updates):
        updated_pages = lm_training._apply_updates(
            pages, updates["votes"], updates["change"]
        )
        assert b"".join(updated_pages.to_pylist()) == vectors.tobytes()


def test_full_batch_fits_in_one_encoding_chunk():
    batch = pa.record_batch({"text": [b"word " * 400] * (BATCH_BYTES // 2000)})
    assert [len(chunk) for chunk in iter_chunks([batch], lm_scoring._CHUNK_BYTES)] == [
        len(batch)
    ]


def test_encoding_computes_one_logarithm_per_distinct_token(monkeypatch):
    lexicon = lm_scoring._Lexicon(
        pa.array([b"a", b""]), np.array([9, 5, 0]), np.array([1, 2, 0])
    )
    chunk = pa.record_batch({"text": [b"a A b " * 100, b""]})
    input_sizes, log10 = [], np.log10
    monkeypatch.setattr(
        np, "log10", lambda values: input_sizes.append(len(values)) or log10(values)
    )
    encoded = lm_scoring._encode_chunk(SimpleNamespace(value=lexicon), 10, chunk)
    n_tokens, n_known, log_counts, log_shares, ids, unmatched_tokens = (
        column.tolist() for column in encoded
    )
    assert input_sizes == [3]
    assert (n_tokens, n_known) == ([301, 1], [201, 1])
    assert log_counts == pytest.approx(
        [200 * log10(9.1) - 100 + log10(5.1), log10(5.1)]
    )
    assert log_shares == pytest.approx([-200, 0])
    assert [np.frombuffer(buffer, np.int32).tolist() for buffer in ids] == [
        [1, 1, 0] * 100 + [2],
        [2],
    ]
    assert unmatched_tokens == [
        [{"place": position, "key": b"b"} for position in range(2, 300, 3)],
        [],
    ]


def test_model_vectors_are_cache_line_aligned():
    pages, models = np.array([-1, 0]), []
    for n_words in range(1, 33):
        tree = WordTree(n_words, context=3, width=16)
        vectors = (
            np.random.default_rng(0)
            .random((tree.bounds(pages)[-1], 16))
            .astype(np.float16)
        )
        models.append(LogBilinear(tree, pages, vectors))
        np.testing.assert_array_equal(models[-1].table, vectors)
    assert {model.table.ctypes.data % 64 for model in models} == {0}


def test_noise_contrastive_training_recovers_normalised_distribution():
    rng, n_words = np.random.default_rng(0), 11
    true_probs = rng.dirichlet(np.ones(n_words), n_words)
    previous_words = rng.integers(n_words, size=200_000)
    next_words = (
        true_probs.cumsum(axis=1)[previous_words]
        < rng.random(len(previous_words))[:, None]
    ).sum(axis=1)
    tree = WordTree(n_words, context=1, width=13)
    pages = [tree.new_page(page, true_probs.mean(axis=0), seed=1) for page in (-1, 0)]
    model = LogBilinear(tree, np.array([-1, 0]), np.vstack(pages))
    rows = model.examples(np.arange(n_words), np.array([0, n_words]))[1]
    trainer = NoiseContrastiveTrainer(
        model, n_noise=3, rate=ScorerSettings.learning_rate, seed=[2]
    )
    for _ in range(3):
        trainer.learn(rows[previous_words, None], rows[next_words], batch_size=500)
    pairs = np.array(list(product(rows, repeat=2)))
    learned_probs = np.exp(model.log_probabilities(pairs[:, :1], pairs[:, 1])).reshape(
        true_probs.shape
    )
    np.testing.assert_allclose(learned_probs.sum(axis=1), 1, rtol=1e-5)
    np.testing.assert_allclose(learned_probs, true_probs, atol=0.03)


def test_scores_are_zero_without_training_data(spark):
    docs = table(spark, DOCS_SCHEMA, [(1, "a b"), (2, None)]).coalesce(1)
    actual = collect_sorted_rows(
        score_documents(docs, lit(None).cast("boolean"), keep=["doc_id"])
    )
    assert actual == [
        pytest.approx((1, 3, 0, 0, 0, 0)),
        pytest.approx((2, 1, 0, 0, 0, 0)),
    ]

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark import TaskContext

from ridespan.llm import packing, queries
from ridespan.llm.packing import PackingSettings, pack_sequences, explode_pieces
from tests.helpers import collect_sorted_rows

SMALL_PACKING_SETTINGS = PackingSettings(capacity=60, n_classes=6, cut_cost=math.inf)


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.get_tokenizer_path(queries.TRAINING_TOKENIZER)


def documents(spark, n_docs, n_partitions):
    """Create documents of 1 to 70 tokens, including the end-of-document token."""
    ids_df = spark.range(0, n_docs, numPartitions=n_partitions)
    return ids_df.selectExpr("id AS doc_id", "repeat('a ', int(id * 37 % 70)) AS text")


def test_single_partition_matches_harmonic_bin_packing(spark, tokenizer_file):
    docs = documents(spark, 400, 1).filter("length(text) < 120")
    doc_ids_by_class = defaultdict(list)
    for doc_id, text in docs.collect():
        doc_ids_by_class[60 // (len(text) // 2 + 1)].append(doc_id)
    expected = {
        tuple(doc_ids_by_class[docs_per_sequence][start : start + docs_per_sequence])
        for docs_per_sequence in range(1, 6)
        for start in range(
            0,
            len(doc_ids_by_class[docs_per_sequence]) - docs_per_sequence + 1,
            docs_per_sequence,
        )
    }
    sequences = pack_sequences(docs, tokenizer_file, 1, settings=SMALL_PACKING_SETTINGS)
    assert expected < {
        tuple(ids) for (ids,) in sequences.select("pieces.doc_id").collect()
    }
    assert explode_pieces(sequences).count() == docs.count()


def test_sequences_are_padded_unless_length_is_power_of_two(spark, tokenizer_file):
    sequences = pack_sequences(
        documents(spark, 70, 1), tokenizer_file, 1, 7, SMALL_PACKING_SETTINGS
    ).collect()
    assert {32, 33} < {sequence.n_tokens for sequence in sequences}
    for _, n_tokens, token_ids, _ in sequences:
        padding = np.frombuffer(token_ids, "<u4")[n_tokens:].tolist()
        assert padding == ([] if n_tokens.bit_count() == 1 else [7] * (60 - n_tokens))


def test_many_small_partitions_add_at_most_one_sequence(spark, tokenizer_file):
    single_partition_df, multi_partition_df = (
        pack_sequences(documents(spark, 600, n), tokenizer_file, 1) for n in (1, 24)
    )
    assert multi_partition_df.count() <= single_partition_df.count() + 1


def test_task_retry_and_multiple_refills_preserve_all_tokens(
    spark, tokenizer_file, monkeypatch
):
    original_pack_partition = packing._pack_partition

    def fail_first_attempt(*args):
        yield from original_pack_partition(*args)
        if TaskContext.get().partitionId() == TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("A failure made up for the test")

    monkeypatch.setattr(packing, "_pack_partition", fail_first_attempt)
    monkeypatch.setattr(packing, "_REFILL_TOKENS", 2 * 60 * 6)
    sequences = pack_sequences(
        documents(spark, 140, 5), tokenizer_file, 1, settings=SMALL_PACKING_SETTINGS
    )
    assert collect_sorted_rows(sequences.select("sequence_id")) == list(
        zip(range(sequences.count()))
    )
    packed_token_counts = dict(
        explode_pieces(sequences).groupBy("doc_id").sum("length").collect()
    )
    assert packed_token_counts == {
        doc_id: doc_id * 37 % 70 + 1 for doc_id in range(140)
    }


def test_splitting_yields_few_pieces_respects_min_length_and_limits_padding():
    settings = PackingSettings()
    piece_count_histogram = Counter()
    first_piece_lengths = settings.first_pieces()
    for n_tokens in range(1, 2049):
        lengths = [
            piece.length
            for piece in packing._split_document(
                0, bytes(4 * n_tokens), first_piece_lengths
            )
        ]
        assert sum(lengths) == n_tokens and min(lengths) >= min(
            n_tokens, settings.min_piece
        )
        assert sum(2048 / (2048 // length) for length in lengths) <= n_tokens + 50
        piece_count_histogram[len(lengths)] += 1
    assert (
        piece_count_histogram[1] + piece_count_histogram[2] + piece_count_histogram[3]
        > 0.99 * piece_count_histogram.total()
    )
    assert [first_piece_lengths[n_tokens] for n_tokens in (100, 680, 1024, 2040)] == [
        100,
        680,
        1024,
        2040,
    ]


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="out of range"):
        PackingSettings(capacity=0)

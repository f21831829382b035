import random
from itertools import product

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from ridespan.llm import queries
from ridespan.llm.token_counts import UnigramVocabulary, count_tokens
from tests.helpers import table, collect_sorted_rows
from tests.llm.brute_force import sort_rows


def compute_reference_token_counts(vocabulary, rows):
    pieces = [("<unknown>", 0.0), *vocabulary.scores.items()]
    if vocabulary.byte_fallback:
        pieces += [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return sort_rows(
        (doc_id, len(tokenizer.encode(text or ""))) for doc_id, text, *_ in rows
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("seed", range(3))
def test_counts_match_reference_tokenizer_for_ties_and_unknown_characters(
    spark, seed, byte_fallback
):
    rng = random.Random(seed)
    pieces = ["".join(chars) for n in (1, 2, 3) for chars in product("▁abcé", repeat=n)]
    # Integer scores nearly proportional to piece length produce many tied segmentations.
    scores = {
        piece: -len(piece) - float(rng.random() < 0.2)
        for piece in rng.sample(pieces, 80)
    }
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    texts = [
        "".join(rng.choices("aaabbbccéé 😀▁", k=rng.randint(0, 30))) for _ in range(500)
    ]
    docs = table(spark, "doc_id int, text string", enumerate(texts)).coalesce(1)
    counts_df = count_tokens(docs, vocabulary, keep=["doc_id"])
    assert collect_sorted_rows(counts_df) == compute_reference_token_counts(
        vocabulary, enumerate(texts)
    )

"""Jobs that run each corpus operator with production settings on the tables in a data folder.

Each job returns one compact row per document or piece, with digests in place of texts, spans
and IDs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from ridespan.llm.decontamination import decontaminate
from ridespan.llm.documents import is_held_out
from ridespan.llm.language_id import identify_languages, train_language_model
from ridespan.llm.lm_scoring import score_documents
from ridespan.llm.mixing import plan_mix
from ridespan.llm.packing import pack_sequences, explode_pieces
from ridespan.llm.quality import evaluate_quality
from ridespan.llm.repeats import remove_repeats
from ridespan.llm.secret_scan import BASE_RULES, SecretLedger
from ridespan.llm.simhash import cluster_near_duplicates
from ridespan.llm.token_counts import count_tokens, load_vocabulary
from ridespan.llm.token_files import read_token_files, write_token_files
from ridespan.plans.data_folder import read_table
from ridespan.session import new_temp_path

SOURCE_WEIGHTS = (5, 2, 1)
COUNTING_VOCABULARY = "piece_bpe_32k.model"
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

_LANGUAGE_FOLDS = 5
_SCORING_FOLDS = 10
_ID_COLUMNS = ["doc_id"]


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with benchmark items, matching 10-grams or entire items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontaminate(
        _read_documents(spark, data_dir), benchmark, keep=_ID_COLUMNS
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the length, repetition and per-language perplexity filters."""
    return evaluate_quality(_read_documents(spark, data_dir), keep=_ID_COLUMNS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document of its near-duplicate cluster."""
    fingerprint = lower(lpad(F.hex("simhash"), 16, "0")).alias("fingerprint")
    clusters = cluster_near_duplicates(
        _read_documents(spark, data_dir), keep=_ID_COLUMNS
    )
    return clusters.select("doc_id", fingerprint, "component_id")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", is_held_out(_LANGUAGE_FOLDS)
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model, keep=[*_ID_COLUMNS, "held_out"])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a data mix the size of the corpus."""
    return plan_mix(_read_documents(spark, data_dir), SOURCE_WEIGHTS, keep=_ID_COLUMNS)


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's optimal segmentation under ``COUNTING_VOCABULARY``."""
    vocabulary = load_vocabulary(get_tokenizer_path(COUNTING_VOCABULARY))
    return count_tokens(_read_documents(spark, data_dir), vocabulary, keep=_ID_COLUMNS)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of potential secrets in each document, scanning with a new ledger."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_finding(finding: Column) -> Column:
        return concat_ws(":", finding["kind"], finding["start"], finding["end"])

    def serialize_findings(findings: Column) -> Column:
        return array_join(transform(findings, format_finding), ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    ledger = SecretLedger(spark, new_temp_path(spark, "secret-ledger"))
    return ledger.scan(_read_documents(spark, data_dir), keep=_ID_COLUMNS).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_findings(col("findings")).alias("spans"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing later occurrences of any 100-byte substring."""
    return remove_repeats(_read_documents(spark, data_dir), keep=_ID_COLUMNS).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability, holding out 10% of the documents from training."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", is_held_out(_SCORING_FOLDS)
    )
    return score_documents(docs, ~col("held_out"), keep=[*_ID_COLUMNS, "held_out"])


def write_and_verify_tokens(docs: DataFrame) -> DataFrame:
    """Write token files to a new ``folder``, then read them back and summarize each document."""
    spark = docs.sparkSession
    output_dir = new_temp_path(spark, "tokens")
    write_token_files(docs, output_dir, get_tokenizer_path(TRAINING_TOKENIZER), END_ID)
    stored = read_token_files(spark, output_dir)
    return stored.withColumns(
        {"ids_crc32": crc32("ids"), "folder": lit(output_dir)}
    ).drop("ids")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in the written token stream and a checksum of its IDs."""
    return write_and_verify_tokens(_read_documents(spark, data_dir)).drop("folder")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and a checksum of its IDs."""
    docs = _read_documents(spark, data_dir)
    tokenizer_path = get_tokenizer_path(TRAINING_TOKENIZER)
    checksum = crc32("ids").alias("ids_crc32")
    return explode_pieces(pack_sequences(docs, tokenizer_path, END_ID)).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )

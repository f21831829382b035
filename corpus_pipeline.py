"""Training corpus preparation pipeline, from raw documents to token files.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory. All stages but the last preserve their input columns, including
any extra ones, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ridespan.llm.decontamination import remove_contaminated_passages
from ridespan.llm.documents import Carried
from ridespan.llm.language_id import identify_languages, train_language_model
from ridespan.llm.mixing import mix_sources
from ridespan.llm.queries import SOURCE_WEIGHTS, write_and_verify_tokens
from ridespan.llm.simhash import drop_near_duplicates
from ridespan.plans.data_folder import read_table
from ridespan.session import make_rolling_stager

log = logging.getLogger(__name__)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no recognised language, such as unknown scripts or random letters.

    Null, empty and letterless texts are also dropped. Long texts are not truncated, and duplicate
    rows get the same result. The model is trained on rows with a ``lang`` label and applied to all
    rows. If no row is labelled, a warning is logged and every text containing a letter is kept.
    """
    passthrough = Carried(docs)
    model = train_language_model(passthrough.docs)
    if not model.languages:
        log.warning(
            "No document has a language to learn from; only texts without letters go"
        )
        return passthrough.result(passthrough.docs.filter(r"text RLIKE r'\p{L}'"), [])
    return passthrough.result(
        identify_languages(passthrough.docs, model).filter("accepted"), []
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping each group's lowest id.

    Long texts are fingerprinted in full. Null, empty and blank texts form a single group.
    """
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the benchmark table in ``sf_dir`` and update ``n_chars``.

    Documents left with no words are dropped. Uncontaminated documents, including null and empty
    ones, are unchanged. Long texts are searched in full, and duplicate rows get the same result.
    """
    return remove_contaminated_passages(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source, including null, has its target share of words.

    Upsampled copies keep the original id. Null and empty texts count as zero words and are sampled
    normally. Long texts are never split, and duplicate rows are sampled individually.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including duplicates, as token ids without truncation.

    A null or empty text produces only the end-of-document token. Returns ``doc_id``, ``start``,
    ``n_tokens`` and ``ids_crc32`` as read back from the output, along with its ``folder``.
    """
    return write_and_verify_tokens(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_per_class),
    ("decontamination", cut_benchmark_passages),
    ("mixing", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each intermediate result is staged as Parquet and deleted once the next stage has finished.
    """
    docs = read_table(spark, sf_dir, "documents")
    materialize = make_rolling_stager(spark)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Run a single corpus operator on Parquet documents and write the result.

Filtering commands preserve the input schema, so they can be chained. Metric commands write their
result columns alongside every input column except the text.
No command overwrites existing output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ridespan.llm.decontamination import remove_contaminated_passages
from ridespan.llm.documents import Carried
from ridespan.llm.hard_negatives import MiningSettings, mine_hard_negatives
from ridespan.llm.kneser_ney import NgramSettings
from ridespan.llm.language_id import identify_languages, train_language_model
from ridespan.llm.lm_scoring import score_documents
from ridespan.llm.mixing import mix_sources
from ridespan.llm.packing import PackingSettings, pack_sequences
from ridespan.llm.quality import evaluate_quality
from ridespan.llm.repeats import remove_repeats_from_text
from ridespan.llm.secret_scan import SecretLedger
from ridespan.llm.simhash import drop_near_duplicates
from ridespan.llm.spelling import group_spellings
from ridespan.llm.token_counts import count_tokens, load_vocabulary
from ridespan.llm.token_files import write_token_files
from ridespan.session import build_session

Arguments = argparse.Namespace


def _language(docs: DataFrame, args: Arguments) -> None:
    """Filter documents by language confidence and, optionally, by predicted language."""
    labelled_df = (
        docs.sparkSession.read.parquet(args.labelled) if args.labelled else docs
    )
    passthrough = Carried(docs)
    predictions_df = identify_languages(
        passthrough.docs, train_language_model(labelled_df), args.min_score
    )
    language_filter = col("lang_pred").isin(args.only) if args.only else lit(True)
    passthrough.result(
        predictions_df.filter(col("accepted") & language_filter), []
    ).write.parquet(args.output)


def _quality(docs: DataFrame, args: Arguments) -> None:
    """Filter documents by length, lexical diversity and perplexity."""
    passthrough = Carried(docs)
    evaluated_df = evaluate_quality(
        passthrough.docs, ngrams=NgramSettings(args.min_count)
    )
    passthrough.result(evaluated_df.filter("kept"), []).write.parquet(args.output)


def _near_dedup(docs: DataFrame, args: Arguments) -> None:
    """Keep one document per cluster of exact and near duplicates."""
    drop_near_duplicates(docs, max_distance=args.max_distance).write.parquet(
        args.output
    )


def _repeats(docs: DataFrame, args: Arguments) -> None:
    """Remove long duplicate substrings, keeping the first occurrence."""
    remove_repeats_from_text(docs, args.length).write.parquet(args.output)


def _decontaminate(docs: DataFrame, args: Arguments) -> None:
    """Remove passages that match benchmark items."""
    remove_contaminated_passages(
        docs, docs.sparkSession.read.parquet(args.benchmark)
    ).write.parquet(args.output)


def _mix(docs: DataFrame, args: Arguments) -> None:
    """Downsample or upsample documents so each source's share of words matches its weight."""
    mix_sources(docs, dict(args.weight), share=args.share).write.parquet(args.output)


def _secrets(docs: DataFrame, args: Arguments) -> None:
    """List each row's secrets, scanning only texts not already recorded in the ledger."""
    ledger = SecretLedger(docs.sparkSession, args.ledger)
    ledger.scan(docs, docs.drop("text").columns).write.parquet(args.output)


def _score(docs: DataFrame, args: Arguments) -> None:
    """Score every document with a neural language model trained on the corpus."""
    scored_df = score_documents(
        docs, expr(args.train_where), keep=docs.drop("text").columns
    )
    scored_df.write.parquet(args.output)


def _count(docs: DataFrame, args: Arguments) -> None:
    """Count each document's tokens using a unigram vocabulary."""
    vocabulary = load_vocabulary(args.vocabulary)
    count_tokens(docs, vocabulary, docs.drop("text").columns).write.parquet(args.output)


def _tokens(docs: DataFrame, args: Arguments) -> None:
    """Write the documents as seekable token files with a manifest."""
    write_token_files(docs, args.output, args.tokenizer, args.end_id)


def _spellings(docs: DataFrame, args: Arguments) -> None:
    """Map each word to a much more frequent spelling at edit distance 1."""
    group_spellings(docs, args.min_length, ratio=args.ratio).write.parquet(args.output)


def _pack(docs: DataFrame, args: Arguments) -> None:
    """Pack the documents' token ids into training sequences with little padding."""
    settings = PackingSettings(args.capacity, cut_cost=args.cut_cost)
    sequences_df = pack_sequences(
        docs, args.tokenizer, args.end_id, args.pad_id, settings
    )
    sequences_df.write.parquet(args.output)


def _negatives(embeddings: DataFrame, args: Arguments) -> None:
    """Mine (anchor, positive, hard negative) triplets from vec_id, embedding and label columns."""
    settings = MiningSettings(min_percent=args.min_percent)
    mine_hard_negatives(embeddings, expr(args.anchors), settings).write.parquet(
        args.output
    )


def _weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


_OPTIONS: dict[str, dict[str, Any]] = {
    "--anchors": {"required": True, "help": "an SQL condition on the rows to mine for"},
    "--benchmark": {"required": True, "help": "Parquet items with item_id and text"},
    "--capacity": {
        "type": int,
        "default": PackingSettings.capacity,
        "help": "tokens a sequence",
    },
    "--cut-cost": {
        "type": float,
        "default": PackingSettings.cut_cost,
        "help": "the padding that a cut must save; inf keeps whole every document that fits",
    },
    "--end-id": {
        "type": int,
        "required": True,
        "help": "the id that ends each document",
    },
    "--labelled": {
        "help": "Parquet rows with text and lang to learn from; by default the input"
    },
    "--ledger": {"required": True, "help": "the folder that records all scans"},
    "--length": {
        "type": int,
        "default": 100,
        "help": "the shortest repeat to cut, in bytes",
    },
    "--max-distance": {
        "type": int,
        "default": 3,
        "help": "the most bits that near copies differ",
    },
    "--min-count": {
        "type": int,
        "default": NgramSettings.min_count,
        "help": "the count from which an n-gram is stored; 1 stores all",
    },
    "--min-length": {
        "type": int,
        "default": 7,
        "help": "the fewest letters of a listed word",
    },
    "--min-percent": {
        "type": int,
        "default": 80,
        "help": "a negative's share of the positive",
    },
    "--min-score": {
        "type": float,
        "default": 0.5,
        "help": "the least probability of a language",
    },
    "--only": {"action": "append", "help": "a language to keep; repeatable"},
    "--pad-id": {"type": int, "default": 0, "help": "the id that fills up a sequence"},
    "--ratio": {
        "type": int,
        "default": 10,
        "help": "how many times as frequent a form must be",
    },
    "--share": {
        "type": float,
        "default": 1.0,
        "help": "the mix's words per word of the input",
    },
    "--tokenizer": {"required": True, "help": "a JSON file of the tokenizers library"},
    "--train-where": {
        "default": "true",
        "help": "an SQL condition on the rows to learn from",
    },
    "--vocabulary": {"required": True, "help": "a SentencePiece model file"},
    "--weight": {
        "action": "append",
        "required": True,
        "type": _weight,
        "metavar": "SOURCE=WEIGHT",
        "help": "repeatable; a source without a weight is left out",
    },
}

_COMMANDS: list[tuple[Callable[[DataFrame, Arguments], None], str]] = [
    (_language, "--labelled --min-score --only"),
    (_quality, "--min-count"),
    (_near_dedup, "--max-distance"),
    (_repeats, "--length"),
    (_decontaminate, "--benchmark"),
    (_mix, "--weight --share"),
    (_secrets, "--ledger"),
    (_score, "--train-where"),
    (_count, "--vocabulary"),
    (_tokens, "--tokenizer --end-id"),
    (_spellings, "--min-length --ratio"),
    (_pack, "--tokenizer --end-id --pad-id --capacity --cut-cost"),
    (_negatives, "--anchors --min-percent"),
]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per operator."""
    parser = argparse.ArgumentParser("ridespan.llm", description=__doc__)
    parser.add_argument(
        "--master", help="such as 'local[*]'; by default as spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, options in _COMMANDS:
        name = job.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "documents", help="a Parquet file or folder with doc_id and text"
        )
        subparser.add_argument("output", help="a new folder to write to")
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a parsed command in the given Spark session."""
    args.job(spark.read.parquet(args.documents), args)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    try:
        run(build_session(args.master), args)
    except (ValueError, OSError, AnalysisException) as error:
        raise SystemExit(f"ridespan.llm: {error}") from error

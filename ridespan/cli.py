"""The ``ridespan`` CLI: run a job on user-supplied files and print its report."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ridespan import workflows
from ridespan.learning.contributions import summarise_contributions
from ridespan.learning.settings import PRODUCTION, QUICK, SEARCH, Settings
from ridespan.learning.store import DamagedModelError, ModelRegistry, load_model
from ridespan.month_profile import profile_minutes, profile_seconds
from ridespan.preparation import prepare, prepare_seconds
from ridespan.promotion import retrain_and_promote
from ridespan.session import build_session
from ridespan.sources.monthly_table import MonthlyTable
from ridespan.sources.tables import StoredTable
from ridespan.sources.trips import (
    RAW_SCHEMAS,
    SOURCE_MONTH,
    extract_month,
    report_schema_drift,
)
from ridespan.streaming.files import read_parquet_stream
from ridespan.streaming.jobs import build_scored_trips_sink
from ridespan.streaming.trials import TrialTracker
from ridespan.tracking.search import SearchPlan
from ridespan.tracking.store import RunStore
from ridespan.tracking.trials import RECORDS_SCHEMA
from ridespan.training_set import TrainingSet
from ridespan.trimming import trim_files

Arguments = argparse.Namespace
_MAX_DISPLAY_ROWS = 200


def _drift(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the columns that are renamed, retyped or absent in some of the files."""
    return report_schema_drift(spark, args.files).filter("drifts")


def _profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Profile a monthly file before modelling."""
    profile = profile_seconds if args.seconds else profile_minutes
    return profile(spark, args.file).orderBy("topic", "item", "statistic")


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a monthly file into a trip table, overwriting any existing data for that month."""
    table = MonthlyTable(spark, args.table)
    table.load(args.file, args.month or extract_month(args.file))
    return table.read().groupBy(SOURCE_MONTH).count().orderBy(SOURCE_MONTH)


def _prepare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add monthly files to a stored training set."""
    training_set = TrainingSet(spark, args.output)
    training_set.add_months(args.files, args.replace)
    return training_set.summary().orderBy(SOURCE_MONTH)


def _trim(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the trips below an estimated outlier threshold and count them per month."""
    return trim_files(spark, args.files, args.output).orderBy(SOURCE_MONTH)


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a model and evaluate it on the validation split."""
    settings = _apply_overrides(PRODUCTION, args)
    prepared = (prepare_seconds if args.seconds else prepare)(spark, args.files)
    return workflows.train_and_validate(
        prepared.without(args.exclude),
        settings,
        model_path=args.model,
        report_path=args.report,
    )


def _tune(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run or resume a tracked hyperparameter search, then refit and save the best model."""
    plan = SearchPlan(n_trials=args.trials, base=_apply_overrides(SEARCH, args))
    trials = workflows.tune(
        spark, args.files, args.store, args.experiment, args.run_name, plan
    )
    return trials.drop("loss", "start_time", "end_time").orderBy("trial")


def _show_run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the parameters and current metrics of one tracked run."""
    return RunStore(spark, args.store).state(args.run_id).orderBy("kind", "name")


def _backtest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score each month with a model trained on all months before it."""
    return workflows.backtest(spark, args.files, _apply_overrides(QUICK, args)).orderBy(
        SOURCE_MONTH
    )


def _register(spark: SparkSession, args: Arguments) -> DataFrame:
    """Register an exported model as the next version under the given name."""
    registry = ModelRegistry(spark, args.registry)
    registry.register(load_model(spark, args.model), args.name, run_id=args.run_id)
    return registry.catalog().drop("manifest")


def _retrain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and register a new version, and promote it if it scores better on a held-out month."""
    settings = _apply_overrides(PRODUCTION, args)
    return retrain_and_promote(
        spark, args.registry, args.name, args.files, args.held_out, settings
    )


def _importance(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank an exported model's features by permutation importance."""
    return workflows.rank_features(spark, args.model, args.files).orderBy("place")


def _evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Evaluate an exported model on the training split of the input files."""
    return workflows.evaluate_export(spark, args.model, args.files)


def _evaluate_version(spark: SparkSession, args: Arguments) -> DataFrame:
    """Evaluate a registered model on all prepared trips from the input files."""
    return workflows.evaluate_version(
        spark, args.registry, args.name, args.version, args.files
    )


def _predict(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a predicted duration for every trip in the input files."""
    model = load_model(spark, args.model)
    return workflows.predict_files(spark, model, args.files, args.output).describe(
        "prediction"
    )


def _explain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write each feature's contribution to the prediction for every trip in the input files."""
    explained_df = workflows.explain_files(spark, args.model, args.files, args.output)
    return summarise_contributions(load_model(spark, args.model), explained_df).orderBy(
        "place"
    )


def _train_ranges(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and export a model with prediction intervals."""
    prepared = prepare(spark, args.files).without(args.exclude)
    interval_model = workflows.learn_ranges(
        prepared, args.model, _apply_overrides(QUICK, args)
    )
    return interval_model.coverage(interval_model.score(prepared.validation()))


def _ranges(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a prediction interval for every trip in the input files and report coverage."""
    workflows.score_ranges(spark, args.model, args.files, args.output)
    return (
        StoredTable(spark, f"{args.output}/coverage")
        .read_newest()
        .orderBy(SOURCE_MONTH)
    )


def _watch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score new files in a landing folder, either once or continuously."""
    trips = read_parquet_stream(
        spark, args.landing, RAW_SCHEMAS.get(args.layout, args.layout)
    )
    sink = build_scored_trips_sink(trips, load_model(spark, args.model), args.output)
    sink.start(args.every).awaitTermination()
    return sink.read().describe("prediction")


def _track(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest trial records from a landing folder, either once or continuously."""
    records = read_parquet_stream(spark, args.landing, RECORDS_SCHEMA)
    tracker = TrialTracker(records, args.output, args.experiment)
    tracker.start(args.every).awaitTermination()
    return tracker.read().orderBy("run_id", "trial")


def _setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    valid_names = [field.name for field in fields(Settings)]
    if name not in valid_names:
        raise argparse.ArgumentTypeError(
            f"{name!r} is not one of {', '.join(valid_names)}"
        )
    try:
        value = value if name == "grow_policy" else json.loads(value)
        Settings(**{name: value})
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{value!r} is no possible {name}") from error
    return name, value


def _apply_overrides(preset: Settings, args: Arguments) -> Settings:
    return replace(preset, **dict(args.set))


_OPTIONS: dict[str, dict[str, Any]] = {
    "file": {"help": "a monthly Parquet file or folder"},
    "files": {"nargs": "+", "help": "monthly Parquet files or folders"},
    "landing": {"help": "the folder in which files arrive"},
    "--every": {"help": "keep watching at this interval, such as '1 minute'"},
    "--exclude": {
        "action": "append",
        "default": [],
        "help": "a feature to leave out; repeatable",
    },
    "--experiment": {"help": "the experiment that the search belongs to"},
    "--held-out": {"help": "a monthly file that neither version has learned from"},
    "--layout": {
        "default": "tolled",
        "help": f"the files' columns: {', '.join(RAW_SCHEMAS)} (the default), or a schema as DDL",
    },
    "--model": {"help": "the folder of the model export"},
    "--month": {"help": "such as 2024-01; by default taken from the file's path"},
    "--name": {"help": "the model's name in the registry"},
    "--output": {"help": "the folder to write to"},
    "--registry": {"help": "the folder of the model registry"},
    "--replace": {"action": "store_true", "help": "let the files replace their months"},
    "--report": {
        "help": "a folder for the error curve and the validation distributions"
    },
    "--run-id": {"help": "the id of a tracked run, such as the one a model came from"},
    "--run-name": {"help": "the name under which the search is recorded and resumed"},
    "--seconds": {
        "action": "store_true",
        "help": "label in seconds, with nothing trimmed",
    },
    "--set": {
        "action": "append",
        "default": [],
        "type": _setting,
        "metavar": "NAME=VALUE",
        "help": "a boosting setting, such as depth=6; repeatable",
    },
    "--store": {"help": "the folder of the run store"},
    "--table": {"help": "the folder of the trip table"},
    "--trials": {
        "type": int,
        "default": SearchPlan.n_trials,
        "help": "how many trials to run",
    },
    "--version": {"type": int, "help": "the model's version"},
}

# (handler, required arguments, optional arguments) for each subcommand.
_COMMANDS: list[tuple[Callable[[SparkSession, Arguments], DataFrame], str, str]] = [
    (_drift, "files", ""),
    (_profile, "file", "--seconds"),
    (_load, "file --table", "--month"),
    (_prepare, "files --output", "--replace"),
    (_trim, "files --output", ""),
    (_train, "files", "--model --report --seconds --exclude --set"),
    (_tune, "files --store --experiment --run-name", "--trials --set"),
    (_show_run, "--store --run-id", ""),
    (_backtest, "files", "--set"),
    (_register, "--model --registry --name", "--run-id"),
    (_retrain, "files --registry --name --held-out", "--set"),
    (_importance, "files --model", ""),
    (_evaluate, "files --model", ""),
    (_evaluate_version, "files --registry --name --version", ""),
    (_predict, "files --model --output", ""),
    (_explain, "files --model --output", ""),
    (_train_ranges, "files --model", "--exclude --set"),
    (_ranges, "files --model --output", ""),
    (_watch, "landing --model --output", "--every --layout"),
    (_track, "landing --experiment --output", "--every"),
]


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Parsed arguments include a handler, called as ``job(spark, args)``."""
    parser = argparse.ArgumentParser(
        "ridespan", description="Trip-duration analytics on Spark."
    )
    parser.add_argument(
        "--master", help="such as 'local[*]'; by default as spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, required, optional in _COMMANDS:
        name = job.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in required.split():
            subparser.add_argument(option, **_OPTIONS[option]).required = True
        for option in optional.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ridespan").setLevel(logging.INFO)
    try:
        args.job(build_session(args.master), args).show(
            _MAX_DISPLAY_ROWS, truncate=False
        )
    except (
        ValueError,
        LookupError,
        OSError,
        AnalysisException,
        DamagedModelError,
    ) as error:
        raise SystemExit(f"ridespan: {error}") from error

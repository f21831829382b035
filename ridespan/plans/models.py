"""Training, persistence and scoring jobs for duration models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ridespan import promotion, workflows
from ridespan.learning.contributions import BASE_VALUE, CONTRIBUTIONS
from ridespan.learning.importance import permutation_importance
from ridespan.learning.model import PREDICTION, train
from ridespan.learning.ranges import QUANTILE_LEVELS
from ridespan.learning.settings import PRODUCTION, QUICK, TUNED, EARLY_STOPPING
from ridespan.learning.store import (
    ModelRegistry,
    export_model,
    load_model,
    read_manifest,
)
from ridespan.operators.columns import select_columns, union_by_name
from ridespan.operators.literals import create_literal_table
from ridespan.plans.data_folder import (
    ALL_MONTHS,
    HOLDOUT_MONTH,
    NEWEST_MONTH,
    NEXT_MONTH,
    OLDEST_MONTH,
    SEARCH_MONTHS,
    TRAINING_MONTHS,
    read_table,
    trip_path,
    trip_paths,
)
from ridespan.preparation import CHARGES, DURATION, ROUTE, prepare
from ridespan.session import new_temp_path, run_in_parallel
from ridespan.sources.tables import StoredTable
from ridespan.sources.trips import PICKUP
from ridespan.tracking.search import refit
from ridespan.tracking.trials import decode_trials

EXPERIMENT = "minutes_model"
SEARCH_NAME = "boosted_search"

_FIT_SUMMARY_COLUMNS = ("n_rows", "n_val", "label_mean", "label_std", "best_iteration")
_MAIN_PARAMETERS = ("depth", "learning_rate", "iterations", "min_data_in_leaf")


def train_seconds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the seconds model on one untrimmed month with categorical zones."""
    report = workflows.train_on_seconds(spark, trip_path(data_dir, NEWEST_MONTH))
    return report.select(*_FIT_SUMMARY_COLUMNS, "rmse", "mae", "r2", "train_r2")


def train_minutes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the minutes model on a trimmed month with calendar and route features."""
    input_path = trip_path(data_dir, OLDEST_MONTH)
    report_path = new_temp_path(spark, "fit-report")
    report = workflows.train_on_minutes(spark, input_path, report_path)
    return report.select(*_FIT_SUMMARY_COLUMNS, *workflows.ERRORS)


def train_and_export_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the production model on all training months, then evaluate and export it."""
    input_paths = trip_paths(data_dir, *TRAINING_MONTHS)
    report = workflows.train_and_export(
        spark, input_paths, new_temp_path(spark, "model")
    )
    return report.select(
        *_FIT_SUMMARY_COLUMNS, *workflows.ERRORS, "feature_names", "categorical_indices"
    )


def evaluate_exported_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the production model, then evaluate the saved copy on one month's training split."""
    path = new_temp_path(spark, "model")
    workflows.train_and_export(spark, trip_paths(data_dir, *TRAINING_MONTHS), path)
    return workflows.evaluate_export(
        spark, path, trip_path(data_dir, "2022-01")
    ).select("n_rows", "n_scored", "label_mean", "label_std", *workflows.ERRORS)


def evaluate_registered_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a tuned model, load it by name and version, and evaluate it on a holdout month."""
    path = new_temp_path(spark, "registry")
    model_name = "duration_tuned"
    model = refit(prepare(spark, trip_paths(data_dir, *SEARCH_MONTHS)), TUNED).model
    version = ModelRegistry(spark, path).register(model, model_name)
    holdout_path = trip_path(data_dir, HOLDOUT_MONTH)
    return workflows.evaluate_version(
        spark, path, model_name, version, holdout_path
    ).drop("mse", "parameters")


def validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation error per iteration to help choose the iteration count."""
    fit_result = train(prepare(spark, trip_path(data_dir, NEWEST_MONTH)), PRODUCTION)
    n_rows = lit(fit_result.n_train + fit_result.n_val).cast("bigint")
    return fit_result.curve(spark).withColumn("n_rows", n_rows)


def validation_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare distributions of validation labels and minutes model predictions for smoothing."""
    input_path = trip_path(data_dir, OLDEST_MONTH)
    report_path = new_temp_path(spark, "fit-report")
    workflows.train_on_minutes(spark, input_path, report_path)
    return StoredTable(spark, f"{report_path}/distributions").read_newest()


def train_with_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train until validation error has not improved for 50 iterations and keep the best model."""
    prepared = prepare(spark, trip_paths(data_dir, *SEARCH_MONTHS))
    fit_result = train(prepared, EARLY_STOPPING)
    history = fit_result.history
    metrics = fit_result.model.evaluate(prepared.validation()).first()
    summary = {
        "n_rows": fit_result.n_train + fit_result.n_val,
        "best_iteration": history.best_iteration,
        "stop_iteration": len(history.train_curve) - 1,
        "val_curve": history.val_curve,
        "val_rmse": metrics.rmse,
        "val_r2": metrics.r2,
    }
    return create_literal_table(
        spark,
        [summary],
        "n_rows bigint, best_iteration int, stop_iteration int, val_curve array<double>, "
        "val_rmse double, val_r2 double",
    )


def train_without_fare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy with and without charge features, which are known only after a trip."""
    variants = {"all": (), "no_charges": CHARGES}
    report = workflows.compare_feature_sets(
        spark, trip_path(data_dir, NEWEST_MONTH), variants
    )
    return report.select(
        "variant", "n_features", "n_rows", "n_val", "rmse", "mae", "r2"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the production model's features by permutation importance."""
    prepared = prepare(spark, trip_paths(data_dir, *TRAINING_MONTHS))
    fit_result = train(prepared, PRODUCTION)
    path = new_temp_path(spark, "model")
    export_model(spark, fit_result.model, path)
    return permutation_importance(
        load_model(spark, path), prepared.validation()
    ).selectExpr(
        "feature",
        f"{fit_result.n_train + fit_result.n_val}L AS n_rows",
        "n_scored AS n_val",
        "* EXCEPT (feature, n_scored)",
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a baseline model trained on the oldest month, then retrain on all training months.

    The retrained model is promoted only if it outperforms the baseline on a holdout month.
    """
    path = new_temp_path(spark, "registry")
    holdout_path = trip_path(data_dir, NEXT_MONTH)
    retrain = partial(
        promotion.retrain_and_promote, spark, path, "duration", held_out=holdout_path
    )
    retrain(trip_path(data_dir, OLDEST_MONTH))
    return retrain(trip_paths(data_dir, *TRAINING_MONTHS))


def backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest: train on all earlier months and evaluate on the next."""
    return workflows.backtest(spark, trip_paths(data_dir, *ALL_MONTHS)).drop("mse")


def tune_track_and_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and track 30 hyperparameter trials, then refit the best on all rows and save it."""
    input_paths = trip_paths(data_dir, *SEARCH_MONTHS)
    store_path = new_temp_path(spark, "runs")
    return workflows.tune(
        spark, input_paths, store_path, EXPERIMENT, SEARCH_NAME
    ).select(
        "trial",
        *_MAIN_PARAMETERS,
        "best_iteration",
        "val_rmse",
        "val_mae",
        "val_r2",
        "is_best",
        "refit_rows",
    )


def refit_best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the latest search's best trial on the combined training and validation splits."""
    return workflows.refit_recorded_search(
        decode_trials(read_table(spark, data_dir, "search_trials")),
        read_table(spark, data_dir, "tracked_runs"),
        EXPERIMENT,
        SEARCH_NAME,
        trip_paths(data_dir, *SEARCH_MONTHS),
        new_temp_path(spark, "runs"),
    ).select("run_id", "trial", *_MAIN_PARAMETERS, "n_rows", "label_std", "train_rmse")


def predict_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict and save durations for all trips in a new month, even those with missing values."""
    model = train(prepare(spark, trip_paths(data_dir, *TRAINING_MONTHS)), QUICK).model
    input_path = trip_path(data_dir, NEXT_MONTH)
    output_path = new_temp_path(spark, "predictions")
    predictions = workflows.predict_files(spark, model, input_path, output_path)
    return select_columns(predictions, [*model.recipe.features, DURATION, PREDICTION])


def predict_duration_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a median duration and an 80% prediction interval for each trip in a new month."""
    train_paths = trip_paths(data_dir, *TRAINING_MONTHS)
    path = new_temp_path(spark, "ranges")
    trips = workflows.predict_ranges(
        spark, train_paths, trip_path(data_dir, NEXT_MONTH), path
    )
    features = read_manifest(spark, f"{path}/model")["feature_names"]
    return select_columns(trips, [*features, DURATION, *QUANTILE_LEVELS])


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's feature contributions, in minutes, for each new trip."""
    model = train(
        prepare(spark, trip_paths(data_dir, *TRAINING_MONTHS)), PRODUCTION
    ).model
    model_path = new_temp_path(spark, "model")
    output_path = new_temp_path(spark, "explanations")
    export_model(spark, model, model_path)
    trips = workflows.explain_files(
        spark, model_path, trip_path(data_dir, NEXT_MONTH), output_path
    )
    extra_columns = [DURATION, PREDICTION, BASE_VALUE, CONTRIBUTIONS]
    return select_columns(trips, [*model.recipe.features, *extra_columns])


def reload_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register two model versions and compare their predictions before saving and after loading."""
    registry = ModelRegistry(spark, new_temp_path(spark, "registry"))
    model_name = "duration"
    trips = prepare(spark, trip_path(data_dir, HOLDOUT_MONTH)).trips

    def score_round_trip(version: int, month: str) -> DataFrame:
        fitted_model = train(prepare(spark, trip_path(data_dir, month)), QUICK).model
        loaded_model = registry.load(
            model_name, registry.register(fitted_model, model_name, version)
        )
        original_predictions = fitted_model.score(trips).withColumnRenamed(
            PREDICTION, "before_save"
        )
        return loaded_model.score(original_predictions).select(
            lit(version).cast("bigint").alias("model_version"),
            PICKUP,
            ROUTE,
            DURATION,
            "before_save",
            col(PREDICTION).alias("after_load"),
        )

    tasks = [
        partial(score_round_trip, *pair) for pair in enumerate(SEARCH_MONTHS, start=1)
    ]
    return union_by_name(run_in_parallel(spark, *tasks))

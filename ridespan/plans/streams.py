"""Streaming jobs that process all available files and return their final output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridespan.learning.model import PREDICTION, train
from ridespan.learning.settings import QUICK
from ridespan.learning.store import export_model, load_model
from ridespan.plans.data_folder import (
    HOLDOUT_MONTH,
    NEWEST_MONTH,
    NEXT_MONTH,
    TRAINING_MONTHS,
    table_path,
    trip_path,
    load_trips,
)
from ridespan.preparation import DURATION, ROUTE, Recipe, fit_recipe, prepare
from ridespan.session import new_temp_path
from ridespan.sources.trips import DROPOFF, RAW_SCHEMAS, PICKUP
from ridespan.streaming import jobs
from ridespan.streaming.files import read_parquet_stream
from ridespan.streaming.trials import TrialTracker
from ridespan.tracking.runs import METRICS_SCHEMA
from ridespan.tracking.trials import RECORDS_SCHEMA
from ridespan.tracking.versions import PREDICTION_LOG_SCHEMA


def _read_trip_stream(spark: SparkSession, data_dir: str, month: str) -> DataFrame:
    schema = RAW_SCHEMAS["tolled" if month >= NEXT_MONTH else "newer"]
    return read_parquet_stream(spark, trip_path(data_dir, month), schema)


def stream_prepare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming trips with the recipe fitted on training data and append their features."""
    path = new_temp_path(spark, "features")
    fit_recipe(load_trips(spark, data_dir, *TRAINING_MONTHS)).save(spark, path)
    trips = _read_trip_stream(spark, data_dir, HOLDOUT_MONTH)
    return jobs.build_prepared_trips_sink(
        trips, Recipe.load(spark, path), path
    ).catch_up()


def stream_score_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming trips with a saved model and append the predictions."""
    model_path = new_temp_path(spark, "model")
    fit_result = train(prepare(spark, trip_path(data_dir, NEWEST_MONTH)), QUICK)
    export_model(spark, fit_result.model, model_path)
    trips = _read_trip_stream(spark, data_dir, NEXT_MONTH)
    sink = jobs.build_scored_trips_sink(
        trips, load_model(spark, model_path), new_temp_path(spark, "predictions")
    )
    return sink.catch_up().select(
        PICKUP, DROPOFF, ROUTE, "trip_distance", DURATION, PREDICTION
    )


def stream_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update missing-value counts and summary statistics per numeric column."""
    trips = _read_trip_stream(spark, data_dir, NEWEST_MONTH)
    return jobs.build_column_profile_sink(
        trips, new_temp_path(spark, "column-profile")
    ).catch_up()


def stream_hourly_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by pickup zone and hour, including late data and out-of-range timestamps."""
    trips = _read_trip_stream(spark, data_dir, NEWEST_MONTH)
    return jobs.build_hourly_durations_sink(
        trips, new_temp_path(spark, "hourly-durations")
    ).catch_up()


def stream_daily_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily error metrics per model version as predictions and actuals arrive."""
    predictions = read_parquet_stream(
        spark, table_path(data_dir, "prediction_log"), PREDICTION_LOG_SCHEMA
    )
    return jobs.build_daily_model_errors_sink(
        predictions, new_temp_path(spark, "daily-errors")
    ).catch_up()


def stream_latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each run's latest metrics, handling duplicates, corrections and late records."""
    metrics = read_parquet_stream(
        spark, table_path(data_dir, "run_metrics"), METRICS_SCHEMA
    )
    return jobs.build_latest_metrics_sink(
        metrics, new_temp_path(spark, "latest-metrics")
    ).catch_up()


def stream_track_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log trials as they finish, maintain a CSV export, and report each search's best so far."""
    records = read_parquet_stream(
        spark, table_path(data_dir, "search_trials"), RECORDS_SCHEMA
    )
    return TrialTracker(
        records, new_temp_path(spark, "tracked-trials"), "searches"
    ).catch_up()

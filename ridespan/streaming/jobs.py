"""Streaming jobs. Each takes a stream and an output path, and returns a sink ready to start.

No job sets a watermark: all late records must be counted, and a single pickup dated years ahead
would advance the watermark past all valid records. State is one small row per output key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, stddev_samp

from ridespan.learning.model import DurationModel
from ridespan.operators.columns import melt, numeric_columns, select_columns
from ridespan.operators.metrics import compute_regression_metrics
from ridespan.preparation import DURATION, MIN_DURATION, Recipe, in_range, with_duration
from ridespan.sources.trips import PICKUP, PICKUP_ZONE, normalize_trips
from ridespan.streaming.files import AppendSink, UpsertSink
from ridespan.tracking.runs import current_metrics
from ridespan.tracking.versions import (
    ACTUAL,
    PREDICTED,
    VERSION_KEY,
    scored_predictions,
)


def build_prepared_trips_sink(
    raw_trips: DataFrame, recipe: Recipe, path: str
) -> AppendSink:
    """Clean trips using the fill value and trim limit from training, and append their features."""
    trips = recipe.apply(normalize_trips(raw_trips))
    if recipe.label == DURATION:
        trips = trips.filter(in_range(recipe.duration_limit))
    return AppendSink(select_columns(trips, [*recipe.features, recipe.label]), path)


def build_scored_trips_sink(
    raw_trips: DataFrame, model: DurationModel, path: str
) -> AppendSink:
    """Append every trip with its features and prediction."""
    return AppendSink(model.predict(normalize_trips(raw_trips)), path)


def build_column_profile_sink(raw_trips: DataFrame, path: str) -> UpsertSink:
    """Maintain null counts and summary statistics for the duration and every numeric column."""
    trips = with_duration(normalize_trips(raw_trips))
    grouped_by_column = melt(trips, numeric_columns(trips)).groupBy("column_name")
    profile = grouped_by_column.agg(
        count_if(col("value").isNull()).alias("n_missing"),
        count("value").alias("n_present"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    # Every batch updates every row, so use a single bucket.
    return UpsertSink(profile, path, ["column_name"], bucket_by="0")


def build_hourly_durations_sink(raw_trips: DataFrame, path: str) -> UpsertSink:
    """Maintain trip counts and duration statistics per wall-clock hour and pickup zone."""
    trips = with_duration(normalize_trips(raw_trips))
    # Avoid date_trunc, which converts through the session time zone.
    hour_start = (
        f"CAST(date({PICKUP}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({PICKUP}))"
    )
    hourly_stats = (
        trips.filter((col(DURATION) > MIN_DURATION) & col(PICKUP_ZONE).isNotNull())
        .groupBy(expr(hour_start).alias("hour_start"), PICKUP_ZONE)
        .agg(
            count("*").alias("n_trips"),
            avg(DURATION).alias("mean_duration"),
            F.max(DURATION).alias("max_duration"),
        )
    )
    return UpsertSink(
        hourly_stats, path, ["hour_start", PICKUP_ZONE], bucket_by="date(hour_start)"
    )


def build_daily_model_errors_sink(prediction_log: DataFrame, path: str) -> UpsertSink:
    """Maintain error metrics per model version and pickup date."""
    keys = [*VERSION_KEY, "pickup_date"]
    predictions = scored_predictions(prediction_log).withColumn(
        "pickup_date", col(PICKUP).cast("date")
    )
    errors = compute_regression_metrics(predictions, ACTUAL, PREDICTED, keys)
    errors = errors.select(*keys, "n_scored", "mae", "rmse")
    return UpsertSink(errors, path, keys, bucket_by="pickup_date")


def build_latest_metrics_sink(metrics: DataFrame, path: str) -> UpsertSink:
    """Maintain the latest record for each run and metric."""
    return UpsertSink(
        current_metrics(metrics), path, ["run_id", "metric_name"], bucket_by="run_id"
    )

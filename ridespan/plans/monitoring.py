"""Model performance monitoring based on logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from ridespan.functions.trips import route_key
from ridespan.operators.histograms import shared_bin_histograms
from ridespan.operators.metrics import compute_regression_metrics
from ridespan.operators.ranking import top_n_per_group
from ridespan.plans.data_folder import read_table
from ridespan.preparation import ROUTE, ZONES
from ridespan.sources.trips import DROPOFF, PICKUP
from ridespan.tracking.versions import (
    ACTUAL,
    PREDICTED,
    VERSION_KEY,
    acceptance,
    describe_versions,
    scored_predictions,
    with_actual,
)


def _read_scored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_predictions(read_table(spark, data_dir, "prediction_log"))


def resolve_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each model version's parameters, features and experiment, flagging invalid manifests."""
    versions = read_table(spark, data_dir, "model_versions")
    return describe_versions(versions, read_table(spark, data_dir, "tracked_runs"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for each model version with logged predictions."""
    predictions = with_actual(read_table(spark, data_dir, "prediction_log"))
    metrics = compute_regression_metrics(predictions, ACTUAL, PREDICTED, VERSION_KEY)
    return metrics.select(
        *VERSION_KEY, "n_rows", "n_scored", "mse", "rmse", "mae", "r2"
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of actual and predicted durations per version using shared bins."""
    return shared_bin_histograms(
        _read_scored_predictions(spark, data_dir), [ACTUAL, PREDICTED], VERSION_KEY
    )


def model_acceptance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each registered version's errors are well below the label mean and stddev."""
    versions = read_table(spark, data_dir, "model_versions")
    return acceptance(versions, read_table(spark, data_dir, "prediction_log"))


def errors_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per version and route to identify high error or bias."""
    predictions = _read_scored_predictions(spark, data_dir).withColumn(
        ROUTE, route_key(*ZONES)
    )
    keys = [*VERSION_KEY, ROUTE]
    return compute_regression_metrics(predictions, ACTUAL, PREDICTED, keys).selectExpr(
        *keys,
        "n_scored",
        "label_mean AS mean_actual",
        "prediction_mean AS mean_predicted",
        "mae",
        "rmse",
    )


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten predictions with the largest absolute error for each version."""
    residuals = _read_scored_predictions(spark, data_dir).withColumn(
        "residual", col(ACTUAL) - col(PREDICTED)
    )
    tie_breakers = map(asc_nulls_last, [PICKUP, DROPOFF, PREDICTED, *ZONES])
    return top_n_per_group(
        residuals, VERSION_KEY, [F.abs("residual").desc(), *tie_breakers], 10
    ).select(
        *VERSION_KEY, "place", PICKUP, DROPOFF, *ZONES, ACTUAL, PREDICTED, "residual"
    )

"""Target-encode categorical features by mean duration and evaluate them on unseen months."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ridespan.operators.columns import union_by_name
from ridespan.operators.encoding import (
    FOLD,
    N_FOLDS,
    TargetEncoder,
    encoded_name,
    count_unseen_categories,
)
from ridespan.operators.literals import add_missing_groups
from ridespan.operators.metrics import compute_regression_metrics
from ridespan.operators.split import fold_number
from ridespan.plans.data_folder import (
    HOLDOUT_MONTH,
    TRAINING_MONTHS,
    UNSEEN_MONTHS,
    load_trips_with_month,
    load_trips,
)
from ridespan.preparation import (
    DURATION,
    MINUTES_CATEGORIES,
    ROUTE,
    trim_outliers,
    trim_and_split,
    with_features,
)
from ridespan.session import new_temp_path, run_in_parallel
from ridespan.sources.tables import StoredTable
from ridespan.sources.trips import SOURCE_MONTH

_ENCODED_COLUMNS = [encoded_name(feature) for feature in MINUTES_CATEGORIES]


def _read_training_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trim_outliers(load_trips(spark, data_dir, *TRAINING_MONTHS))


def category_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the smoothed mean duration for each value of the categorical features."""
    train_df = _read_training_trips(spark, data_dir)
    encoder = TargetEncoder.fit(train_df, MINUTES_CATEGORIES, DURATION)
    encodings = encoder.table.select(
        "feature",
        "category",
        col("n").alias("n_trips"),
        col("mean").alias("mean_duration"),
        lit(encoder.prior).cast("double").alias("prior"),
        "encoding",
    )
    return StoredTable(spark, new_temp_path(spark, "encodings")).write(encodings)


def encode_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the categories of training trips out of fold to prevent target leakage."""
    trips = trim_and_split(load_trips(spark, data_dir, *TRAINING_MONTHS))
    trips_with_folds = trips.withColumn(FOLD, fold_number(N_FOLDS))
    encoder = TargetEncoder.fit(trips_with_folds, MINUTES_CATEGORIES, DURATION, N_FOLDS)
    encoded = encoder.transform_out_of_fold(trips_with_folds)
    return encoded.select(*MINUTES_CATEGORIES, DURATION, FOLD, *_ENCODED_COLUMNS)


def encode_unseen_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the training encodings to every trip of a new month; unseen categories get the prior."""
    train_df = _read_training_trips(spark, data_dir)
    encoder = TargetEncoder.fit(train_df, MINUTES_CATEGORIES, DURATION)
    trips = with_features(load_trips(spark, data_dir, HOLDOUT_MONTH))
    return encoder.transform(trips).select(*MINUTES_CATEGORIES, *_ENCODED_COLUMNS)


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often categories absent from the training data occur in each unseen month."""
    train_df = _read_training_trips(spark, data_dir)
    trips = with_features(load_trips_with_month(spark, data_dir, *UNSEEN_MONTHS))
    report = count_unseen_categories(
        trips, train_df, MINUTES_CATEGORIES, [SOURCE_MONTH]
    )
    groups = {SOURCE_MONTH: UNSEEN_MONTHS, "feature": MINUTES_CATEGORIES}
    return add_missing_groups(report, groups, report.drop(*groups).columns)


def route_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline errors on unseen months by predicting each route's smoothed mean duration."""

    def fit_route_encoder() -> TargetEncoder:
        return TargetEncoder.fit(
            _read_training_trips(spark, data_dir), [ROUTE], DURATION
        )

    def load_trimmed_month(month: str) -> DataFrame:
        return trim_outliers(load_trips_with_month(spark, data_dir, month))

    month_loaders = [partial(load_trimmed_month, month) for month in UNSEEN_MONTHS]
    encoder, *monthly_dfs = run_in_parallel(spark, fit_route_encoder, *month_loaders)
    scored = encoder.transform(union_by_name(monthly_dfs))
    metrics = compute_regression_metrics(
        scored, DURATION, encoded_name(ROUTE), [SOURCE_MONTH]
    ).selectExpr(
        SOURCE_MONTH,
        "n_scored",
        "mse",
        "rmse",
        "mae",
        "if(label_variance > 0, r2, NULL) AS r2",
    )
    return add_missing_groups(metrics, {SOURCE_MONTH: UNSEEN_MONTHS}, ["n_scored"])

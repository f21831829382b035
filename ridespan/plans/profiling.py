"""Data profiling reports for raw trip columns."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from ridespan.month_profile import (
    amounts_by_passengers,
    profile_minutes,
    profile_seconds,
)
from ridespan.operators.columns import melt, numeric_columns, union_by_name
from ridespan.operators.literals import add_missing_groups
from ridespan.operators.profile import (
    compare_to_baseline,
    correlations,
    rank_correlations,
    describe,
    count_missing,
    count_missing_patterns,
    modes,
)
from ridespan.operators.quantiles import approx_borders, approx_quantiles
from ridespan.plans.data_folder import (
    ALL_MONTHS,
    NEWEST_MONTH,
    OLDEST_MONTH,
    TRAINING_MONTHS,
    UNSEEN_MONTHS,
    trip_path,
    trip_paths,
    load_trips_with_month,
    load_trips,
)
from ridespan.plans.durations import PER_MILLES
from ridespan.preparation import (
    CHARGES,
    DURATION,
    trim_outliers,
    with_duration,
    with_features,
)
from ridespan.sources.trips import SOURCE_MONTH, PASSENGER_COUNT, read_trips_by_month

_CONTINUOUS_COLUMNS = (
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)


def profile_month_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the latest training month with the label in seconds."""
    return profile_seconds(spark, trip_path(data_dir, NEWEST_MONTH))


def profile_month_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the oldest month, its derived features and the effect of trimming on its label."""
    return profile_minutes(spark, trip_path(data_dir, OLDEST_MONTH))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values for every column in each month's schema."""
    monthly_trips = read_trips_by_month(spark, trip_paths(data_dir, *ALL_MONTHS))
    return union_by_name(
        count_missing(trips.drop(SOURCE_MONTH)).select(
            lit(month).alias(SOURCE_MONTH), "*"
        )
        for month, trips in monthly_trips
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing-value patterns in the training months.

    Columns that are missing together cannot be used to impute each other.
    """
    return count_missing_patterns(load_trips(spark, data_dir, *TRAINING_MONTHS))


def correlation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric columns by correlation with passenger count to guide its imputation."""
    trips = with_features(with_duration(load_trips(spark, data_dir, *TRAINING_MONTHS)))
    return rank_correlations(trips, PASSENGER_COUNT)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a month's pairwise correlations to find redundant or jointly missing columns."""
    trips = with_duration(load_trips(spark, data_dir, NEWEST_MONTH))
    return correlations(trips, list(combinations(sorted(numeric_columns(trips)), 2)))


def amount_by_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean total amount and number of trips per passenger count over all months."""
    return amounts_by_passengers(load_trips(spark, data_dir, *ALL_MONTHS))


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each numeric column as a candidate imputation value."""
    trips = load_trips(spark, data_dir, *ALL_MONTHS)
    columns = numeric_columns(trips)
    mode_stats = modes(melt(trips, columns), "value", ["column_name"])
    return add_missing_groups(
        mode_stats, {"column_name": columns}, ["frequency", "n_tied", "n_present"]
    )


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles per numeric column to spot anomalies."""
    trips = with_duration(load_trips(spark, data_dir, *TRAINING_MONTHS))
    columns = numeric_columns(trips)
    stats = describe(melt(trips, columns), "value", ["column_name"])
    return add_missing_groups(stats, {"column_name": columns}, ["count"]).selectExpr(
        "column_name",
        "count AS n_present",
        "mean AS mean_value",
        "std AS std_value",
        "min AS min_value",
        "p25",
        "p50",
        "p75",
        "max AS max_value",
    )


def compare_months_to_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each unseen month's numeric feature drift from training to explain accuracy loss."""
    features = [PASSENGER_COUNT, "trip_distance", *CHARGES]
    unseen_trips = load_trips_with_month(spark, data_dir, *UNSEEN_MONTHS)
    training_trips = load_trips(spark, data_dir, *TRAINING_MONTHS)
    return compare_to_baseline(
        unseen_trips, training_trips, features, {SOURCE_MONTH: UNSEEN_MONTHS}
    )


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of duration, distance and amounts in one scan."""
    columns = [DURATION, *_CONTINUOUS_COLUMNS]
    values = melt(with_duration(load_trips(spark, data_dir, *ALL_MONTHS)), columns)
    quantiles = [per_mille / 1000 for per_mille in PER_MILLES]
    estimates = approx_quantiles(values, "value", quantiles, 0.0005, ["column_name"])
    return (
        add_missing_groups(estimates, {"column_name": columns}, ["n_present"])
        .select("*", posexplode(lit(list(PER_MILLES))).alias("position", "per_mille"))
        .selectExpr(
            "column_name", "per_mille", "n_present", "estimates[position] AS estimate"
        )
    )


def approx_feature_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 32 quantile bin edges per continuous feature, with exact counts below each."""
    trimmed_trips = trim_outliers(load_trips(spark, data_dir, *TRAINING_MONTHS))
    return approx_borders(
        trimmed_trips, _CONTINUOUS_COLUMNS, n_borders=32, rank_error=0.002
    )

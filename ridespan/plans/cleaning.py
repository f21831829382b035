"""Prepare trips for the models and audit the changes made during preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when

from ridespan.operators.columns import select_columns
from ridespan.operators.literals import add_missing_groups
from ridespan.operators.profile import mode_hit_rates
from ridespan.operators.split import IS_VAL, exact_split
from ridespan.plans.data_folder import (
    ALL_MONTHS,
    NEWEST_MONTH,
    NEXT_MONTH,
    SEARCH_MONTHS,
    TRAINING_MONTHS,
    trip_path,
    trip_paths,
    load_trips_with_month,
    load_trips,
)
from ridespan.preparation import (
    DURATION,
    MINUTES_CATEGORIES,
    ZONES,
    Recipe,
    compute_cleaning_params,
    count_by_month,
    duration_limit,
    fill_passengers,
    in_range,
    fit_recipe,
    compute_passenger_fill_value,
    prepare_seconds,
    trim_and_split,
    trim_reason,
    with_duration,
    with_duration_sec,
    with_features,
)
from ridespan.session import checkpoint_table, new_temp_path
from ridespan.sources.tables import StoredTable
from ridespan.sources.trips import (
    DROPOFF,
    SOURCE_MONTH,
    PASSENGER_COUNT,
    PICKUP,
    VENDOR_ID,
)
from ridespan.training_set import TrainingSet
from ridespan.trimming import trim_files

_TRIP_SUMMARY_COLUMNS = (
    VENDOR_ID,
    PICKUP,
    DROPOFF,
    *ZONES,
    "trip_distance",
    "total_amount",
)


def prepare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and store the training months as train and validation rows for the minutes model."""
    training_set = TrainingSet(spark, new_temp_path(spark, "training-set"))
    training_set.add_months(trip_paths(data_dir, *TRAINING_MONTHS))
    return training_set.read().drop(SOURCE_MONTH)


def prepare_trips_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare one month for the seconds model, keeping both zone columns and all outliers."""
    return prepare_seconds(spark, trip_path(data_dir, NEWEST_MONTH)).table()


def add_month_and_reprepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a training set, add a month, and show how the new limits change the older months."""
    training_set = TrainingSet(spark, new_temp_path(spark, "training-set"))
    training_set.add_months(trip_paths(data_dir, *TRAINING_MONTHS[:-1]))
    initial_summary = training_set.summary().selectExpr("1 AS stage", "*")
    training_set.add_months(trip_path(data_dir, NEWEST_MONTH))
    return initial_summary.unionByName(
        training_set.summary().selectExpr("2 AS stage", "*")
    )


def prepare_with_training_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved training recipe to a new month, flagging outliers instead of dropping them."""
    path = new_temp_path(spark, "recipe")
    fit_recipe(load_trips(spark, data_dir, *TRAINING_MONTHS)).save(spark, path)
    recipe = Recipe.load(spark, path)
    trips = recipe.apply(load_trips(spark, data_dir, NEXT_MONTH))
    flagged = trips.withColumn("in_range", in_range(recipe.duration_limit))
    return select_columns(flagged, [*recipe.features, DURATION, "in_range"])


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive durations, calendar fields and the route for every raw trip, including invalid ones."""
    trips = load_trips(spark, data_dir, *ALL_MONTHS).select(PICKUP, DROPOFF, *ZONES)
    return with_features(with_duration(with_duration_sec(trips)))


def impute_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing passenger counts with the mode and flag the imputed rows."""
    trips = load_trips(spark, data_dir, *SEARCH_MONTHS).select(
        PICKUP, DROPOFF, *ZONES, PASSENGER_COUNT
    )
    flagged = trips.withColumn("was_missing", col(PASSENGER_COUNT).isNull())
    return fill_passengers(flagged, compute_passenger_fill_value(trips))


def fill_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare imputing passenger counts by vendor, hour or route mode against the global mode."""
    trimmed = trim_and_split(load_trips(spark, data_dir, *TRAINING_MONTHS))
    groupings = ["nothing", *MINUTES_CATEGORIES]
    return mode_hit_rates(
        trimmed.withColumn("nothing", lit(0)), PASSENGER_COUNT, groupings, IS_VAL
    )


def trimmed_out_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips dropped during preparation to a quarantine table with their rejection reason."""
    trips = with_duration(load_trips_with_month(spark, data_dir, *TRAINING_MONTHS))
    flagged = trips.withColumn("reason", trim_reason(duration_limit(trips)))
    quarantine = StoredTable(spark, new_temp_path(spark, "quarantine"))
    rejected = quarantine.write(flagged.filter("reason IS NOT NULL"))
    return rejected.select(SOURCE_MONTH, *_TRIP_SUMMARY_COLUMNS, DURATION, "reason")


def cleaning_audit_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report imputation and trimming counts for each month prepared independently, as in scoring."""
    value_counts = checkpoint_table(
        count_by_month(load_trips_with_month(spark, data_dir, *ALL_MONTHS))
    )
    is_duration = col("column_name") == DURATION
    reason = trim_reason(col("limit"))
    conditions = {
        "n_rows": is_duration,
        "n_no_duration": is_duration & (reason == "no_duration"),
        "n_too_short": is_duration & (reason == "too_short"),
        "n_too_long": is_duration & (reason == "too_long"),
        "n_kept": is_duration & reason.isNull(),
        "n_filled": ~is_duration & col("value").isNull(),
    }
    n = col("n")
    agg_exprs = [
        F.sum(when(condition, n).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    audit = (
        # Safe to broadcast: there is only one limit per file.
        value_counts.join(
            broadcast(compute_cleaning_params(value_counts, SOURCE_MONTH)),
            SOURCE_MONTH,
            "left",
        )
        .withColumn(DURATION, col("value"))
        .groupBy(SOURCE_MONTH, "fill_value", col("limit").alias("p99"))
        .agg(*agg_exprs)
        .select(SOURCE_MONTH, *conditions, "fill_value", "p99")
    )
    return add_missing_groups(audit, {SOURCE_MONTH: ALL_MONTHS}, list(conditions))


def approx_trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim all months at an approximate limit, store the remaining trips and count them exactly."""
    return trim_files(
        spark, trip_paths(data_dir, *ALL_MONTHS), new_temp_path(spark, "trimmed")
    )


def train_val_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign exactly 20% of a month's rows to validation, without a primary key."""
    return exact_split(
        load_trips(spark, data_dir, NEWEST_MONTH).select(*_TRIP_SUMMARY_COLUMNS)
    )

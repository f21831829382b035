"""Trip duration statistics before and after cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, map_from_arrays, struct

from ridespan.functions.numbers import strictly_between
from ridespan.functions.trips import MICROS_PER_MINUTE, micros_between
from ridespan.operators.histograms import integer_histogram
from ridespan.operators.profile import describe, moments_from_counts
from ridespan.operators.quantiles import (
    DURATION_GRID,
    approx_quantiles,
    exact_quantiles,
    quantiles_from_counts,
    value_counts,
)
from ridespan.operators.split import IS_VAL
from ridespan.plans.data_folder import (
    ALL_MONTHS,
    TRAINING_MONTHS,
    load_trips_with_month,
    load_trips,
)
from ridespan.preparation import (
    DURATION,
    DURATION_SEC,
    MIN_DURATION,
    ROUTE,
    trim_outliers,
    trim_counts,
    with_duration,
    with_duration_sec,
    with_split,
)
from ridespan.session import checkpoint_table
from ridespan.sources.trips import DROPOFF, SOURCE_MONTH, PICKUP, PICKUP_ZONE

# Median and upper quantiles used as candidate outlier thresholds, in thousandths.
PER_MILLES = (500, 900, 950, 980, 990, 999)
_NAMED_QUANTILES = {str(per_mille): per_mille / 1000 for per_mille in PER_MILLES}


def _duration_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts of training durations, checkpointed so queries share one scan."""
    trips = load_trips(spark, data_dir, *TRAINING_MONTHS)
    counts = value_counts(
        trips.select(micros_between(PICKUP, DROPOFF).alias("micros")), "micros"
    )
    return checkpoint_table(counts).selectExpr(
        "value AS micros", "value / 1e6 / 60 AS value", "n"
    )


def _within_trim_limit(limit: float | Column | None) -> Column:
    return strictly_between(col("value"), MIN_DURATION, limit)


def _mean_where(condition: str) -> Column:
    return expr(
        f"sum(n * value) FILTER (WHERE {condition}) / sum(n) FILTER (WHERE {condition})"
    )


def duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact upper quantiles of untrimmed training durations to choose a trim limit."""
    trips = with_duration_sec(load_trips(spark, data_dir, *TRAINING_MONTHS))
    return (
        exact_quantiles(trips, DURATION_SEC, _NAMED_QUANTILES, grid=DURATION_GRID)
        .unpivot([], None, "per_mille", DURATION_SEC)
        .withColumn("per_mille", col("per_mille").cast("int"))
        .withColumn(DURATION, col(DURATION_SEC) / 60)
    )


def target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cleaned trip durations and compare the training and validation means."""
    trips = with_duration(with_split(load_trips(spark, data_dir, *TRAINING_MONTHS)))
    trimmed_counts = trim_counts(
        checkpoint_table(value_counts(trips, DURATION, [IS_VAL]))
    )
    split_stats = trimmed_counts.agg(
        struct(
            expr(f"coalesce(sum(n) FILTER (WHERE {IS_VAL}), 0)").alias("n_val"),
            _mean_where(f"NOT {IS_VAL}").alias("train_mean"),
            _mean_where(IS_VAL).alias("val_mean"),
        )
    )
    p95 = quantiles_from_counts(trimmed_counts, {"p95": 0.95}, grid=DURATION_GRID)
    return (
        moments_from_counts(trimmed_counts)
        .toDF("n_rows", "label_mean", "label_std", "label_min", "label_max")
        .withColumns({"label_p95": p95.scalar(), "sides": split_stats.scalar()})
        .select("*", "sides.*")
        .drop("sides")
    )


def trim_limit_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retained trip count, label mean and stddev for each candidate trim limit."""
    counts = _duration_counts(spark, data_dir)
    limits = quantiles_from_counts(counts, _NAMED_QUANTILES, grid=DURATION_GRID).first()
    limit_map = map_from_arrays(
        lit(list(PER_MILLES)), lit(list(limits)).cast("array<double>")
    )
    keys = ["per_mille", "duration_limit"]
    trimmed_counts = counts.select("*", explode(limit_map).alias(*keys)).filter(
        _within_trim_limit(col(keys[1]))
    )
    return moments_from_counts(trimmed_counts, keys).selectExpr(
        *keys, "count AS n_kept", "mean AS label_mean", "std AS label_std"
    )


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned durations in 50 equal-width bins, assigned using integer microseconds."""
    trimmed_counts = trim_counts(_duration_counts(spark, data_dir)).selectExpr(
        "micros AS value", "n"
    )
    return integer_histogram(trimmed_counts, MICROS_PER_MINUTE).withColumnRenamed(
        "n", "n_trips"
    )


def route_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration statistics per directed route in the cleaned training months."""
    trimmed_trips = trim_outliers(load_trips(spark, data_dir, *TRAINING_MONTHS))
    return describe(
        trimmed_trips, DURATION, [ROUTE], {"p50": 0.5, "p95": 0.95}, DURATION_GRID
    ).selectExpr(
        ROUTE,
        "count AS n_trips",
        "mean AS mean_duration",
        "std AS std_duration",
        "min AS min_duration",
        "p50",
        "p95",
        "max AS max_duration",
    )


def duration_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned durations by month, weekday and hour to assess the calendar features."""
    trimmed_trips = trim_outliers(
        load_trips_with_month(spark, data_dir, *TRAINING_MONTHS)
    )
    keys = [SOURCE_MONTH, "dayofweek", "hour", "is_weekend"]
    return describe(
        trimmed_trips, DURATION, keys, {"median_duration": 0.5}, DURATION_GRID
    ).selectExpr(*keys, "count AS n_trips", "mean AS mean_duration", "median_duration")


def approx_zone_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration quantiles per pickup zone to show where a global limit over-trims."""
    trips = with_duration(load_trips(spark, data_dir, *ALL_MONTHS))
    valid_trips = trips.filter(
        (col(DURATION) > MIN_DURATION) & col(PICKUP_ZONE).isNotNull()
    )
    return approx_quantiles(
        valid_trips, DURATION, [0.5, 0.95, 0.99], 0.002, [PICKUP_ZONE]
    ).selectExpr(
        PICKUP_ZONE,
        "n_present AS n_trips",
        "estimates[0] AS p50",
        "estimates[1] AS p95",
        "estimates[2] AS p99",
    )

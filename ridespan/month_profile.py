"""Single-table profiling reports on a monthly file, for exploratory analysis before modelling.

A report has one row per ``topic``, ``item`` and ``statistic``, with its ``stat_value``. It runs two
concurrent scans of the file, without Python UDFs: one profiles each column against the passenger
count, and the other counts labels and passenger groups. Label quantiles are computed while the
column scan is still running.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, format_string, lit, when

from ridespan.functions.numbers import strictly_between
from ridespan.operators.columns import melt, numeric_columns, union_by_name
from ridespan.operators.profile import (
    QUARTILES,
    profile_against_anchor,
    mean_by_group,
    moments_from_counts,
)
from ridespan.operators.quantiles import DURATION_GRID, quantiles_from_counts
from ridespan.preparation import (
    DURATION,
    DURATION_SEC,
    MIN_DURATION,
    TRIM_QUANTILE,
    with_duration,
    with_duration_sec,
    with_features,
)
from ridespan.session import checkpoint_table, run_in_parallel
from ridespan.sources.trips import PASSENGER_COUNT, read_trips

# The label quantiles that each report shows.
SECONDS_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
MINUTES_QUANTILES = {**QUARTILES, "p90": 0.9, "p95": 0.95, "p98": 0.98, "p99": 0.99}
TRIMMED_QUANTILES = {"p95": 0.95}


def amounts_by_passengers(trips: DataFrame) -> DataFrame:
    """Return the mean and non-null count of ``total_amount`` per passenger count."""
    means_df = mean_by_group(trips, PASSENGER_COUNT, "total_amount")
    return means_df.toDF(PASSENGER_COUNT, "mean_total_amount", "trip_count")


def _to_topic_rows(
    topic: str, df: DataFrame, item: Column, statistics: Sequence[str]
) -> DataFrame:
    tagged_df = df.withColumns({"topic": lit(topic), "item": item})
    melted_df = melt(tagged_df, statistics, ["topic", "item"], "statistic")
    return melted_df.withColumnRenamed("value", "stat_value")


def _build_column_topics(
    enriched_df: DataFrame, raw_columns: Sequence[str]
) -> DataFrame:
    """Count nulls in the raw columns and profile the numeric columns against passenger count."""
    numeric_names = numeric_columns(enriched_df, without=[PASSENGER_COUNT])
    profile_df = profile_against_anchor(
        enriched_df,
        PASSENGER_COUNT,
        list(dict.fromkeys([*raw_columns, *numeric_names])),
    )
    profile_df = profile_df.withColumnRenamed("n_missing", "count")
    stats_df = _to_topic_rows(
        "anchor", profile_df, col("column_name"), ["count", "null_both", "correlation"]
    )
    is_count = col("statistic") == "count"
    item = col("item")
    report_df = stats_df.filter(
        when(is_count, item.isin(*raw_columns)).otherwise(item.isin(*numeric_names))
    )
    return report_df.withColumn(
        "topic", when(is_count, "missing").otherwise(col("topic"))
    )


def _aggregate_amounts_and_labels(
    enriched_df: DataFrame, label: str
) -> tuple[DataFrame, DataFrame]:
    """Return the report rows for amounts per passenger count, and the label's value counts."""
    aggregated_df = enriched_df.groupingSets(
        [[PASSENGER_COUNT], [label]], PASSENGER_COUNT, label
    ).agg(
        count("*").alias("n"),
        avg("total_amount").alias("mean_total_amount"),
        count("total_amount").alias("trip_count"),
    )
    aggregated_df = checkpoint_table(aggregated_df)
    amounts_df = aggregated_df.dropna(subset=[PASSENGER_COUNT])
    passengers = format_string("%.0f", PASSENGER_COUNT)
    return (
        _to_topic_rows(
            "passengers", amounts_df, passengers, ["mean_total_amount", "trip_count"]
        ),
        aggregated_df.select(col(label).alias("value"), "n").dropna(),
    )


def _build_report(
    trips: DataFrame,
    enriched_df: DataFrame,
    label: str,
    build_label_topics: Callable[[DataFrame], list[DataFrame]],
) -> DataFrame:
    """Combine the topics common to both reports with those built from the label's value counts."""

    def compute_column_stats() -> DataFrame:
        return checkpoint_table(_build_column_topics(enriched_df, trips.columns))

    def compute_group_stats() -> DataFrame:
        amounts_df, counts = _aggregate_amounts_and_labels(enriched_df, label)
        return checkpoint_table(
            union_by_name([amounts_df, *build_label_topics(counts)])
        )

    return union_by_name(
        run_in_parallel(trips.sparkSession, compute_column_stats, compute_group_stats)
    )


def _build_seconds_topics(counts: DataFrame) -> list[DataFrame]:
    quantiles = quantiles_from_counts(counts, SECONDS_QUANTILES, grid=DURATION_GRID)
    return [
        _to_topic_rows("label", quantiles, lit(DURATION_SEC), list(SECONDS_QUANTILES))
    ]


def _build_minutes_topics(counts: DataFrame) -> list[DataFrame]:
    probabilities = {**MINUTES_QUANTILES, "limit": TRIM_QUANTILE}
    quantiles = checkpoint_table(
        quantiles_from_counts(counts, probabilities, grid=DURATION_GRID)
    )
    trimmed_counts = counts.filter(
        strictly_between(col("value"), MIN_DURATION, quantiles.first().limit)
    )
    trimmed_quantiles = quantiles_from_counts(
        trimmed_counts, TRIMMED_QUANTILES, grid=DURATION_GRID
    )
    item = lit(DURATION)
    summary_stats = ["mean", "std", "min", "max"]
    return [
        _to_topic_rows(
            "label", moments_from_counts(counts), item, ["count", *summary_stats]
        ),
        _to_topic_rows("label", quantiles, item, list(MINUTES_QUANTILES)),
        _to_topic_rows(
            "trimmed", moments_from_counts(trimmed_counts), item, summary_stats
        ),
        _to_topic_rows("trimmed", trimmed_quantiles, item, list(TRIMMED_QUANTILES)),
    ]


def profile_seconds(spark: SparkSession, file: str) -> DataFrame:
    """Report nulls, passenger count correlations, group amounts and label quantiles in seconds."""
    trips = read_trips(spark, file)
    return _build_report(
        trips, with_duration_sec(trips), DURATION_SEC, _build_seconds_topics
    )


def profile_minutes(spark: SparkSession, file: str) -> DataFrame:
    """Build a report like :func:`profile_seconds` that also covers the calendar features.

    The label is reported in minutes, before and after trimming.
    """
    trips = read_trips(spark, file)
    return _build_report(
        trips, with_features(with_duration(trips)), DURATION, _build_minutes_topics
    )

"""The layout of a data folder: one ``<table>.parquet`` file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridespan.sources.trips import read_trips_with_month, read_trips

TRAINING_MONTHS = ("2021-01", "2022-01", "2023-01", "2024-01")
UNSEEN_MONTHS = ("2023-03", "2025-01")
ALL_MONTHS = tuple(sorted(TRAINING_MONTHS + UNSEEN_MONTHS))
# The oldest and newest training months, used for hyperparameter search.
SEARCH_MONTHS = OLDEST_MONTH, NEWEST_MONTH = TRAINING_MONTHS[0], TRAINING_MONTHS[-1]
# One unseen month within the training period and one after it.
HOLDOUT_MONTH, NEXT_MONTH = UNSEEN_MONTHS


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without transforming it."""
    return spark.read.parquet(table_path(data_dir, name))


def trip_path(data_dir: str, month: str) -> str:
    """Return the trip data path for a month such as ``2024-01``."""
    return table_path(data_dir, f"trips_{month.replace('-', '_')}")


def trip_paths(data_dir: str, *months: str) -> list[str]:
    """Return the trip data paths for the given months."""
    return [trip_path(data_dir, month) for month in months]


def load_trips(spark: SparkSession, data_dir: str, *months: str) -> DataFrame:
    """Load the normalised trips for the given months into one DataFrame."""
    return read_trips(spark, trip_paths(data_dir, *months))


def load_trips_with_month(
    spark: SparkSession, data_dir: str, *months: str
) -> DataFrame:
    """Load trips like :func:`load_trips`, with ``source_month`` as the first column."""
    return read_trips_with_month(spark, trip_paths(data_dir, *months))

"""Ingestion jobs for monthly trip files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit, trunc

from ridespan.operators.ranking import head_and_tail
from ridespan.plans.data_folder import (
    ALL_MONTHS,
    NEWEST_MONTH,
    trip_path,
    trip_paths,
    load_trips_with_month,
    load_trips,
)
from ridespan.session import new_temp_path, run_in_parallel
from ridespan.sources.monthly_table import MonthlyTable
from ridespan.sources.trips import DROPOFF, SOURCE_MONTH, PICKUP, report_schema_drift


def union_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all months, reconciling differences in column names, types and column sets."""
    return load_trips_with_month(spark, data_dir, *ALL_MONTHS)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report renamed, retyped and missing columns per month for review before a union."""
    return report_schema_drift(spark, trip_paths(data_dir, *ALL_MONTHS))


def load_monthly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all months into a table, reload one to simulate redelivery, and summarize by month."""
    table = MonthlyTable(spark, new_temp_path(spark, "trips"))
    load_tasks = [
        partial(table.load, trip_path(data_dir, month), month) for month in ALL_MONTHS
    ]
    run_in_parallel(spark, *load_tasks)
    table.load(trip_path(data_dir, NEWEST_MONTH), NEWEST_MONTH)

    month_start = concat(SOURCE_MONTH, lit("-01")).cast("date")
    is_outside_month = trunc(col(PICKUP).cast("date"), "month") != month_start
    trips_by_month = table.read().groupBy(SOURCE_MONTH)
    return trips_by_month.agg(
        count("*").alias("n_rows"),
        count_if(is_outside_month).alias("n_outside_month"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
        F.sum("total_amount").alias("amount_sum"),
        count("zone_toll_fee").alias("n_zone_toll"),
    )


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a month's five earliest and five latest trips to reveal out-of-range dates."""
    trips = load_trips(spark, data_dir, NEWEST_MONTH)
    return head_and_tail(trips.filter(col(PICKUP).isNotNull()), [PICKUP, DROPOFF])

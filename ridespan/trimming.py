"""Trim duration outliers across months using an approximate cutoff, and record exact row counts.

The files are scanned twice: once to estimate the cutoff, and once to write the retained trips. The
counts are observed during that write and committed with it, so they always match the stored rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from ridespan.operators.columns import union_by_name
from ridespan.operators.literals import create_literal_table
from ridespan.operators.quantiles import approx_quantiles
from ridespan.preparation import (
    DURATION,
    MIN_DURATION,
    TRIM_QUANTILE,
    in_range,
    with_duration,
)
from ridespan.sources.tables import StoredTable
from ridespan.sources.trips import SOURCE_MONTH, TripFiles, read_trips_by_month

CUTOFF_RANK_ERROR = 0.0005

_TRIM_STATS_SCHEMA = (
    f"{SOURCE_MONTH} string, n_rows bigint, n_positive bigint, n_kept bigint, cutoff double, "
    "minutes double"
)


def trim_files(
    spark: SparkSession,
    files: TripFiles,
    path: str,
    rank_error: float = CUTOFF_RANK_ERROR,
) -> DataFrame:
    """Write the trips within a global approximate cutoff and return :func:`read_trim_report`."""
    monthly_trips = [
        (month, with_duration(trips))
        for month, trips in read_trips_by_month(spark, files)
    ]
    all_trips = union_by_name(trips for _, trips in monthly_trips)
    quantiles = approx_quantiles(all_trips, DURATION, [TRIM_QUANTILE], rank_error)
    cutoff = quantiles.selectExpr("estimates[0]").first()[0]

    # A null cutoff would make the filter constant, and Spark would skip the scan that collects metrics.
    is_retained = in_range(MIN_DURATION if cutoff is None else cutoff)
    metrics = [
        count("*").alias("n_rows"),
        count_if(col(DURATION) > MIN_DURATION).alias("n_positive"),
        count_if(is_retained).alias("n_kept"),
        coalesce(F.sum(when(is_retained, col(DURATION))), lit(0.0)).alias("minutes"),
    ]
    observations = [(month, trips, Observation()) for month, trips in monthly_trips]

    def collect_trim_stats(_output_dir: str) -> dict[str, Any]:
        stats_by_month = defaultdict(Counter)
        for month, _, observation in observations:
            stats_by_month[month].update(observation.get)
        return {"cutoff": cutoff, "months": stats_by_month}

    observed_trips = union_by_name(
        trips.observe(observation, *metrics) for _, trips, observation in observations
    )
    StoredTable(spark, path).deliver(
        observed_trips.filter(is_retained), collect_trim_stats
    )
    return read_trim_report(spark, path)


def read_trim_report(spark: SparkSession, path: str) -> DataFrame:
    """Return per-month statistics for the latest trim written to ``path``. No trips are read.

    Of the ``n_rows`` input trips, ``n_positive`` exceeded the minimum duration and ``n_kept`` were
    also below the ``cutoff``. ``mean_duration`` covers only the retained trips.
    """
    metadata = StoredTable(spark, path).required_newest().notes
    rows = (
        {SOURCE_MONTH: month, "cutoff": metadata["cutoff"], **stats}
        for month, stats in metadata["months"].items()
    )
    report = create_literal_table(spark, rows, _TRIM_STATS_SCHEMA)
    return report.withColumn("mean_duration", try_divide("minutes", "n_kept")).drop(
        "minutes"
    )

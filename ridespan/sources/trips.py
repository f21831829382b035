"""Readers for monthly trip files, whose column names, types and column sets drift over time."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ridespan.operators.columns import (
    normalize,
    normalize_names,
    require_names,
    union_by_name,
)
from ridespan.operators.literals import create_literal_table
from ridespan.sources.schemas import read_schemas

TripFiles = str | os.PathLike | Sequence[str | os.PathLike | tuple[str, str]]
"""A path or a list of paths. Use a ``(month, path)`` entry if the path contains no month."""

SOURCE_MONTH = "source_month"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PICKUP_ZONE = "pulocationid"
DROPOFF_ZONE = "dolocationid"
VENDOR_ID = "vendorid"
PASSENGER_COUNT = "passenger_count"

# Columns required by preparation and training, with their normalized types.
REQUIRED_COLUMNS = {
    VENDOR_ID: "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    PASSENGER_COUNT: "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    PICKUP_ZONE: "bigint",
    DROPOFF_ZONE: "bigint",
    "payment_type": "bigint",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

_RAW_SCHEMA_TEMPLATE = (
    "VendorID {id}, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count {code}, trip_distance double, RatecodeID {code}, store_and_fwd_flag string, "
    "PULocationID {id}, DOLocationID {id}, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, {fees}"
)
# Known schema versions of the raw trip files, oldest first. A streaming read must specify one.
RAW_SCHEMAS = {
    "older": _RAW_SCHEMA_TEMPLATE.format(
        id="bigint", code="double", fees="airport_fee double"
    ),
    "newer": _RAW_SCHEMA_TEMPLATE.format(
        id="int", code="bigint", fees="Airport_fee double"
    ),
    "tolled": _RAW_SCHEMA_TEMPLATE.format(
        id="int", code="bigint", fees="Airport_fee double, Zone_Toll_fee double"
    ),
}


class _SourceFile(NamedTuple):
    month: str
    path: str
    schema: StructType


def extract_month(path: str) -> str:
    """Return the last month in a path as ``YYYY-MM``, or the path itself if it contains none."""
    matches = re.findall(r"(?<!\d)(\d{4})[-_](0[1-9]|1[0-2])(?!\d)", str(path))
    return "-".join(matches[-1]) if matches else str(path).rstrip("/")


def resolve_month_paths(files: TripFiles) -> list[tuple[str, str]]:
    """Return ``(month, path)`` for each file, in input order."""
    entries = [files] if isinstance(files, (str, os.PathLike)) else files
    if not entries:
        raise ValueError("At least one monthly file is needed")
    return [
        file if isinstance(file, tuple) else (extract_month(file), str(file))
        for file in entries
    ]


def normalize_trips(raw_df: DataFrame) -> DataFrame:
    """Normalize column names and types across schema versions, and convert NaN to null."""
    return normalize(raw_df, REQUIRED_COLUMNS)


def _read_file_schemas(
    spark: SparkSession, files: TripFiles, strict: bool = False
) -> list[_SourceFile]:
    """Read each file's schema. If ``strict``, validate that it has all required columns."""
    months, paths = zip(*resolve_month_paths(files))
    schemas = read_schemas(spark, paths)
    if strict:
        for path, schema in zip(paths, schemas):
            require_names(normalize_names(schema.names), REQUIRED_COLUMNS, path)
    return list(map(_SourceFile, months, paths, schemas))


def _scan_by_schema(
    spark: SparkSession, files: Iterable[_SourceFile]
) -> Iterator[DataFrame]:
    """Yield one normalized DataFrame for each group of files with the same schema."""
    paths_by_schema = defaultdict(list)
    for file in files:
        paths_by_schema[file.schema].append(file.path)
    for schema, paths in paths_by_schema.items():
        yield normalize_trips(spark.read.schema(schema).parquet(*paths))


def read_trips(
    spark: SparkSession, files: TripFiles, strict: bool = False
) -> DataFrame:
    """Read trip files into a single normalized DataFrame.

    Each file is read with its own schema, because Parquet schema merging fails on columns that
    were renamed or retyped. Files with the same schema share a scan, so the plan stays small
    regardless of the number of months.
    """
    return union_by_name(
        _scan_by_schema(spark, _read_file_schemas(spark, files, strict))
    )


def read_trips_by_month(
    spark: SparkSession, files: TripFiles, strict: bool = False
) -> list[tuple[str, DataFrame]]:
    """Read trip files as ``(month, normalized DataFrame)`` pairs.

    Each DataFrame has ``source_month`` followed by only the columns of its own files. A month's
    files share a scan unless their schemas differ, in which case the month appears once per schema.
    """
    files_by_month = defaultdict(list)
    for file in _read_file_schemas(spark, files, strict):
        files_by_month[file.month].append(file)
    return [
        (month, trips.select(lit(month).alias(SOURCE_MONTH), "*"))
        for month, month_files in files_by_month.items()
        for trips in _scan_by_schema(spark, month_files)
    ]


def read_trips_with_month(
    spark: SparkSession, files: TripFiles, strict: bool = False
) -> DataFrame:
    """Like :func:`read_trips`, but add ``source_month``. Filtering on it prunes the other files."""
    return union_by_name(
        trips for _, trips in read_trips_by_month(spark, files, strict)
    )


def report_schema_drift(spark: SparkSession, files: TripFiles) -> DataFrame:
    """Report each file's raw name and type for every column in any file. No rows are read."""
    months, _, schemas = zip(*_read_file_schemas(spark, files))
    empty_dfs = {
        schema: create_literal_table(spark, [], schema.toDDL())
        for schema in dict.fromkeys(schemas)
    }
    file_dfs = [empty_dfs[schema] for schema in schemas]
    file_dtypes = [dict(zip(normalize_names(df.columns), df.dtypes)) for df in file_dfs]
    union_df = union_by_name(
        df.toDF(*normalize_names(df.columns)) for df in empty_dfs.values()
    )

    report = []
    for name, common_type in union_df.dtypes:
        raw_fields = [dtypes.get(name, (None, None)) for dtypes in file_dtypes]
        column_info = {
            "column_name": name,
            "common_type": common_type,
            "drifts": len(set(raw_fields)) > 1,
            "is_required": name in REQUIRED_COLUMNS,
        }
        for month, (raw_name, data_type) in zip(months, raw_fields):
            report.append(
                {
                    SOURCE_MONTH: month,
                    "raw_name": raw_name,
                    "data_type": data_type,
                    **column_info,
                }
            )
    return create_literal_table(
        spark,
        report,
        f"{SOURCE_MONTH} string, column_name string, raw_name string, data_type string, "
        "common_type string, drifts boolean, is_required boolean",
    )

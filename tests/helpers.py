"""Helpers for building small test inputs and comparing tables."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from ridespan.operators.literals import create_literal_table
from ridespan.plans import sql

NAN, INF = float("nan"), float("inf")
MONDAY = datetime(2024, 1, 1, 8)


def table(spark, schema, rows):
    """Create a DataFrame from tuples."""
    names = create_literal_table(spark, [], schema).columns
    return create_literal_table(spark, [dict(zip(names, row)) for row in rows], schema)


def collect_sorted_rows(df):
    """Collect a DataFrame as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def trip(minutes=10.0, pickup=MONDAY, **overrides):
    """Build a synthetic raw trip record."""
    has_dropoff = pickup is not None and minutes is not None
    return {
        "VendorID": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": (
            pickup + timedelta(minutes=minutes) if has_dropoff else None
        ),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "RatecodeID": 1.0,
        "store_and_fwd_flag": "N",
        "PULocationID": 1,
        "DOLocationID": 2,
        "payment_type": 1,
        "total_amount": 12.5,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
        **overrides,
    }


def make_linear_trips(n_trips=300):
    """Build synthetic trips that take about three minutes per mile."""
    return [
        trip(
            3 * (1 + i % 9) + i / 1000,
            MONDAY + timedelta(hours=i),
            trip_distance=1.0 + i % 9,
        )
        for i in range(n_trips)
    ]


def write_rows(path, rows, without=()):
    """Write records as a Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows).drop_columns(list(without)), path)
    return str(path)


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_plans(spark, monkeypatch):
    """Return a list that captures the plan of each later collect, checkpoint or Parquet write."""
    plans, empty_df = [], spark.range(0)

    def with_plan_capture(action):
        def wrapper(target, *args):
            df = vars(target).get("_df", target)
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(target, *args)

        return wrapper

    for instance, name in (
        (empty_df, "collect"),
        (empty_df, "checkpoint"),
        (empty_df.write, "parquet"),
    ):
        monkeypatch.setattr(
            type(instance), name, with_plan_capture(getattr(type(instance), name))
        )
    return plans


def run_sql(data_dir, statement):
    """Run DuckDB SQL over a data directory. The statement may use the library's shared CTEs."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql.expand_sql(statement)))


def _to_comparable_frame(arrow_table):
    """Convert an Arrow table to a sorted pandas DataFrame that distinguishes null from NaN.

    Floats are sorted at reduced precision so that rounding differences do not affect row order.
    """
    pdf = pd.DataFrame()
    for name, column in zip(arrow_table.column_names, arrow_table.columns):
        if pa.types.is_floating(column.type):
            pdf[name] = column.to_numpy()
            pdf[f"{name} is null"] = column.is_null().to_numpy()
        else:
            pdf[name] = pd.Series(
                [repr(value) for value in column.to_pylist()], dtype=object
            )
    floats = pdf.select_dtypes("float")
    sort_keys = pdf.drop(columns=floats.columns).join(floats.astype(np.float32))
    return pdf.loc[sort_keys.sort_values(list(sort_keys.columns)).index].reset_index(
        drop=True
    )


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same schema and rows, ignoring row order."""
    schemas = [
        from_arrow_schema(t.schema, prefer_timestamp_ntz=True)
        for t in (actual, expected)
    ]
    assert schemas[0].simpleString() == schemas[1].simpleString()
    pd.testing.assert_frame_equal(
        _to_comparable_frame(actual),
        _to_comparable_frame(expected),
        rtol=1e-9,
        atol=1e-9,
    )


def assert_sample_fraction(n_sampled, n_rows, fraction=0.2):
    """Assert that the sampled fraction matches ``fraction`` within sampling error."""
    assert abs(n_sampled / n_rows - fraction) <= 0.01 + 2 / math.sqrt(n_rows)


def assert_within_rank_error(estimate, values, quantile, rank_error):
    """Assert that a quantile estimate is within the allowed rank error."""
    sorted_values, n = np.sort(values), len(values)
    min_rank = max(math.floor((quantile - rank_error) * n), 1)
    max_rank = min(math.ceil((quantile + rank_error) * n + 1), n)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, corr

from ridespan.functions.numbers import (
    is_finite,
    is_present,
    strictly_between,
    deterministic_uniform,
)
from ridespan.functions.trips import (
    calendar_fields,
    micros_between,
    minutes_between,
    route_key,
    seconds_between,
)
from ridespan.session import session_settings
from tests.helpers import INF, NAN, table, collect_sorted_rows


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
def test_durations_use_wall_clock_time(spark, zone):
    intervals = [
        (datetime(2023, 3, 12, 1, 50), datetime(2023, 3, 12, 3, 10, 0, 500_000)),
        (datetime(2023, 3, 12, 2, 30), datetime(2023, 3, 12, 3)),
        (datetime(2024, 1, 1), datetime(2023, 12, 31, 23, 59, 59, 999_999)),
        (datetime(1, 1, 1), datetime(9999, 12, 31)),
    ]
    df = table(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [*intervals, (None, datetime(2024, 1, 1))],
    )
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        duration_fns = (micros_between, seconds_between, minutes_between)
        actual = collect_sorted_rows(df.select(*(fn("a", "b") for fn in duration_fns)))
    seconds = sorted((end - start).total_seconds() for start, end in intervals)
    assert actual == [(None, None, None), *((int(s * 1e6), s, s / 60) for s in seconds)]


def test_week_starts_on_monday_and_null_timestamp_is_not_weekend(spark):
    timestamps = [
        datetime(2024, 1, 1, 23),
        datetime(2024, 1, 6),
        datetime(2023, 3, 12, 2, 30),
        None,
    ]
    df = table(spark, "at timestamp_ntz", [(ts,) for ts in timestamps])
    actual = collect_sorted_rows(df.withColumns(calendar_fields("at")).drop("at"))
    assert actual == [(None, None, 0), (0, 5, 1), (2, 6, 1), (23, 0, 0)]


def test_route_key_is_directional_and_encodes_null_zones_as_nan(spark):
    df = table(
        spark, "a bigint, b int", [(1, 23), (12, 3), (23, 1), (None, 2), (None, None)]
    )
    routes = {route for (route,) in collect_sorted_rows(df.select(route_key("a", "b")))}
    assert routes == {"1_23", "12_3", "23_1", "nan_2", "nan_nan"}


def test_infinity_is_present_but_not_finite(spark):
    df = table(spark, "i int, x double", enumerate([1.0, NAN, INF, -INF, None]))
    actual = collect_sorted_rows(df.select("i", is_finite(df.x), is_present(df.x)))
    assert [row[1] for row in actual] == [True, False, False, False, None]
    assert [row[2] for row in actual] == [True, False, True, True, False]


@pytest.mark.parametrize(
    "high, inside", [(3.0, [1.5, 2.9]), (1.0, []), (0.0, []), (None, [])]
)
def test_strictly_between_excludes_bounds_and_missing_values(spark, high, inside):
    values = [None, -INF, 0.0, 0.5, 1.0, 1.5, 2.9, 3.0, INF, NAN]
    df = table(spark, "x double", [(value,) for value in values])
    actual = [row[0] for row in df.select(strictly_between(df.x, 1.0, high)).collect()]
    assert actual == [value in inside for value in values]


def test_random_values_are_uniform_and_uncorrelated_across_seeds(spark):
    df = (
        spark.range(20_000)
        .select(deterministic_uniform(1, "id"), deterministic_uniform(2, "id"))
        .toDF("u", "v")
    )
    minimum, mean, maximum, correlation = df.agg(
        F.min("u"), avg("u"), F.max("u"), corr("u", "v")
    ).first()
    assert 0 < minimum < 0.001 and 0.999 < maximum < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.03

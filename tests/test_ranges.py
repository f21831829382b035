from datetime import timedelta

import numpy as np
import pytest
from ridespan.learning.ranges import Spread
from tests.helpers import MONDAY, table, trip, collect_sorted_rows


def make_heteroscedastic_trips(seed, n_trips):
    """Generate trips at about three minutes per mile, with more relative noise on short trips."""
    rng = np.random.default_rng(seed)
    miles = rng.integers(1, 10, n_trips).astype(float)
    minutes = 3 * miles * np.exp(rng.normal(0, 0.5 / miles))
    pickup_times = (MONDAY + timedelta(minutes=i) for i in range(n_trips))
    return [
        trip(*timing, trip_distance=distance)
        for *timing, distance in zip(minutes, pickup_times, miles)
    ]


def test_negative_prediction_is_clamped_to_minimum_scale(spark):
    spread = Spread(0.5, [4.0], {"low": [0.5, 0.75], "high": [2.0, 1.25]})
    df = table(spark, "prediction double", [(-3.0,), (4.0,), (8.0,)])
    assert collect_sorted_rows(df.withColumns(spread.quantiles())) == [
        (-3, 0.25, 1),
        (4, 2, 8),
        (8, 6, 10),
    ]

import numpy as np
import pytest

from ridespan.operators import quantiles
from ridespan.operators.quantiles import (
    DEFAULT_GRID,
    DURATION_GRID,
    equal_frequency_borders,
    approx_borders,
    approx_quantiles,
    exact_quantiles,
)
from tests.helpers import (
    assert_within_rank_error,
    get_final_plan,
    table,
    collect_sorted_rows,
)

QUANTILES = {
    "low": 0,
    "third": 1 / 3,
    "median": 0.5,
    "p99": 0.99,
    "p999": 0.999,
    "high": 1,
}
RNG = np.random.default_rng(3)
SAMPLES = {
    "single": [4.5],
    "interpolated": [1, 2, 3, 10],
    "signs": [-1e300, -2, -1e-310, -0.0, 0.0, 5e-324, 3, 1e300],
    "ties": RNG.integers(-2, 3, 500),
    "one cell": 1e9 + RNG.random(700),
    "skewed": RNG.lognormal(0, 3, 3000),
    None: [7, 8],
}


@pytest.fixture(scope="module")
def samples(spark):
    rows = [(key, float(value)) for key, values in SAMPLES.items() for value in values]
    return table(
        spark, "key string, x double", [*rows, ("ties", None), ("empty", None)]
    )


@pytest.mark.parametrize("grid", [DEFAULT_GRID, DURATION_GRID])
def test_exact_quantiles_match_numpy(samples, grid):
    rows = exact_quantiles(samples, "x", QUANTILES, ["key"], grid).collect()
    assert {row.key for row in rows} == set(SAMPLES)
    for key, *actual in rows:
        expected = np.quantile(SAMPLES[key], list(QUANTILES.values()))
        assert actual == pytest.approx(expected, rel=1e-12), key


@pytest.mark.parametrize(
    "n, quantile, rank", [(101, 0.29, 29), (101, 0.07, 7), (301, 0.99, 297)]
)
def test_quantile_at_integer_rank_returns_exact_value(spark, n, quantile, rank):
    assert exact_quantiles(spark.range(n), "id", {"q": quantile}).first().q == rank


def test_all_null_column_has_null_quantiles(spark):
    df = table(spark, "x double", [(None,)])
    assert collect_sorted_rows(exact_quantiles(df, "x", {"q": 0.5})) == [(None,)]


def test_exact_quantiles_reject_probability_above_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(spark.range(3), "id", {"q": 99})


@pytest.mark.parametrize("keys", [[], ["VendorID"]])
def test_exact_quantiles_scan_once(spark, small_dir, keys):
    trips = spark.read.parquet(f"{small_dir}/trips_2024_01.parquet")
    plan = get_final_plan(exact_quantiles(trips, "tip_amount", {"q": 0.9}, keys))
    assert plan.count("FileScan") == 1


def test_approx_quantiles_are_within_rank_error(samples):
    rows = approx_quantiles(samples, "x", [0.5, 0.99], 0.01, ["key"]).collect()
    results_by_key = {key: rest for key, *rest in rows}
    assert results_by_key.pop("empty") == [0, None]
    for key, (n_non_null, estimates) in results_by_key.items():
        assert n_non_null == len(SAMPLES[key])
        for quantile, estimate in zip([0.5, 0.99], estimates):
            assert_within_rank_error(estimate, SAMPLES[key], quantile, 0.01)


def test_skewed_partition_groups_merge_within_rank_error_without_coalescing_scan(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "_PARTITIONS_PER_LOT", 2)
    df = spark.range(0, 90_000, numPartitions=9).filter("id < 30000 OR id % 50 = 0")
    values = df.toArrow()["id"].to_numpy()
    probabilities = [0.0, 0.3, 0.5, 0.97, 0.999, 1.0]
    result = approx_quantiles(df, "id", probabilities, 0.002)
    assert "Coalesce " not in get_final_plan(result)
    n_non_null, estimates = result.first()
    assert n_non_null == len(values)
    for probability, estimate in zip(probabilities, estimates):
        assert_within_rank_error(estimate, values, probability, 0.002)
    assert collect_sorted_rows(
        approx_quantiles(df.filter("id < 0"), "id", probabilities, 0.002)
    ) == [(0, None)]


def test_approx_quantiles_reject_rank_error_below_sketch_limit(spark):
    with pytest.raises(ValueError, match="take exact quantiles"):
        approx_quantiles(spark.range(1), "id", [0.5], 1e-5)


def test_approx_borders_handle_constant_and_all_null_columns(spark):
    df = table(spark, "flat int, void double", [(3, None)] * 4)
    assert collect_sorted_rows(approx_borders(df, df.columns, 2, 0.01)) == [
        ("flat", 1, 4, 3.0, 4),
        ("flat", 2, 4, 3.0, 4),
        ("void", 1, 0, None, 0),
        ("void", 2, 0, None, 0),
    ]


def test_equal_frequency_borders_split_evenly_and_separate_rare_codes(spark):
    df = spark.range(1, 101).selectExpr("id", "least(id, 3) AS code", "1 AS flat")
    assert collect_sorted_rows(equal_frequency_borders(df, df.columns, 3)) == [
        ("code", 1.0),
        ("code", 2.0),
        ("id", 25.0),
        ("id", 50.0),
        ("id", 75.0),
    ]

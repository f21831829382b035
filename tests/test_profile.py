import re

import numpy as np
import pytest
from pyspark.sql.functions import desc

from ridespan.operators.histograms import shared_bin_histograms, integer_histogram
from ridespan.operators.profile import (
    profile_against_anchor,
    compare_to_baseline,
    correlations,
    rank_correlations,
    describe,
    mean_by_group,
    count_missing,
    modes,
)
from ridespan.operators.ranking import head_and_tail, top_n_per_group
from ridespan.plans import cleaning, profiling
from ridespan.session import session_settings
from tests.helpers import NAN, get_final_plan, capture_plans, table, collect_sorted_rows


def test_missing_counts_list_every_column_of_an_empty_table(spark):
    assert collect_sorted_rows(count_missing(table(spark, "a int, b string", []))) == [
        ("a", 0, 0),
        ("b", 0, 0),
    ]


def test_mode_ignores_nulls_and_returns_smallest_on_ties(spark):
    df = table(spark, "x int", [(x,) for x in (3, 3, 1, 1, 2, None, None, None)])
    assert collect_sorted_rows(modes(df, "x")) == [(1, 2, 2, 5)]


def test_mean_by_group_drops_null_keys_and_counts_non_null_values(spark):
    df = table(spark, "k int, x double", [(1, 2.0), (1, None), (None, 9.0), (0, None)])
    assert collect_sorted_rows(mean_by_group(df, "k", "x")) == [
        (0, None, 0),
        (1, 2.0, 1),
    ]


def test_describe_is_numerically_stable_for_large_values(spark):
    values = 1e9 + np.random.default_rng(1).integers(0, 40, 300) / 8
    df = table(
        spark, "k string, x double", [(None, x) for x in values] + [("one", 2.0)]
    )
    multi_row_stats, single_row_stats = collect_sorted_rows(describe(df, "x", ["k"]))
    expected_stats = [
        300,
        values.mean(),
        values.std(ddof=1),
        values.min(),
        values.max(),
    ]
    assert multi_row_stats[1:] == pytest.approx(
        [*expected_stats, *np.quantile(values, [0.25, 0.5, 0.75])], rel=1e-7
    )
    assert single_row_stats == ("one", 1, 2.0, None, 2.0, 2.0, 2.0, 2.0, 2.0)


def test_describe_scans_once(spark, small_dir):
    trips = spark.read.parquet(f"{small_dir}/trips_2024_01.parquet")
    assert (
        get_final_plan(describe(trips, "tip_amount", ["VendorID"])).count("FileScan")
        == 1
    )


def test_correlation_uses_pairwise_complete_rows(spark):
    rows = [(1, 1), (2, 5), (3, 4), (None, 9), (7, None), (None, None)]
    result = correlations(table(spark, "a int, b int", rows), [("a", "b")]).first()
    assert tuple(result) == ("a", "b", 1, 3, pytest.approx(0.720577, abs=1e-6))


def test_correlations_are_numerically_stable_across_batches_and_partitions(spark):
    x, noise = np.random.default_rng(3).normal(size=(2, 500))
    x, y = 1e9 + np.sort(x), np.sort(x) + noise - 1e8
    df = table(spark, "x double, y double", [*zip(x, y), (1e18, None)])
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = correlations(df, [("x", "y")])
        assert "Generate" not in get_final_plan(result)
        assert result.first().correlation == pytest.approx(
            np.corrcoef(x, y)[0, 1], rel=1e-6
        )


@pytest.mark.parametrize(
    "job, n_scans",
    [
        (profiling.profile_month_seconds, 2),
        (profiling.profile_month_minutes, 2),
        (profiling.correlation_matrix, 1),
        (cleaning.cleaning_audit_by_month, 6),
        (cleaning.approx_trim_outliers, 2 * 6),
    ],
)
def test_reports_use_expected_number_of_file_scans(
    spark, tiny_dir, monkeypatch, job, n_scans
):
    plans = capture_plans(spark, monkeypatch)
    job(spark, tiny_dir).collect()
    assert "".join(plans).count("FileScan") == n_scans


@pytest.mark.parametrize(
    "name", ["profile_month_seconds", "profile_month_minutes", "correlation_profile"]
)
def test_profiles_use_built_in_co_moments_without_python_udfs(
    spark, tiny_dir, monkeypatch, name
):
    plans = capture_plans(spark, monkeypatch)
    getattr(profiling, name)(spark, tiny_dir).collect()
    assert "partial_regr_sxy" in "".join(plans)
    assert not re.search("Python|Arrow|Pandas", "".join(plans))


def test_anchor_profile_is_numerically_stable_and_counts_any_column_type(spark):
    x, noise = np.random.default_rng(3).normal(size=(2, 500))
    x, y = 1e9 + np.sort(x), np.sort(x) + noise - 1e8
    rows = [*zip(x, y, "ab" * 250), (1e18, None, None), (NAN, NAN, "c")]
    df = table(spark, "`x.1` double, y double, flag string", rows)
    assert collect_sorted_rows(profile_against_anchor(df, "y", ["x.1", "flag"])) == [
        ("flag", 1, 1, 500, None),
        ("x.1", 1, 1, 500, pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-6)),
    ]
    assert collect_sorted_rows(profile_against_anchor(df.limit(0), "y", ["flag"])) == [
        ("flag", 0, 0, 0, None)
    ]
    assert rank_correlations(df.select("y"), "y").isEmpty()


def test_undefined_correlations_are_null_and_rank_last(spark):
    rows = [(float(i), 0.1, None, -2.0 * i, i % 2) for i in range(50)] + [
        (None, 5.0, 1.0, 0.0, 0)
    ]
    df = table(
        spark, "anchor double, flat double, apart double, down double, odd int", rows
    )
    ranked = rank_correlations(df, "anchor").select(
        "place", "column_name", "correlation"
    )
    assert collect_sorted_rows(ranked) == [
        (1, "down", pytest.approx(-1)),
        (2, "odd", pytest.approx(0.034648, abs=1e-6)),
        (3, "apart", None),
        (4, "flat", None),
    ]


def test_compare_to_baseline_handles_empty_groups_and_all_null_baseline_column(spark):
    baseline = table(spark, "x int, y int", [(1, None), (3, None)])
    df = table(
        spark, "k string, x int, y int", [("a", 0, 5), ("a", 3, 5), ("a", None, 5)]
    )
    report = compare_to_baseline(df, baseline, ["x", "y"], {"k": ["a", "b"]})
    assert collect_sorted_rows(
        report.select("k", "feature", "mean_value", "train_mean", "n_outside")
    ) == [
        ("a", "x", 1.5, 2.0, 1),
        ("a", "y", 5.0, None, 0),
        ("b", "x", None, 2.0, 0),
        ("b", "y", None, None, 0),
    ]


@pytest.mark.parametrize(
    "counts, expected",
    [
        ([(0, 1), (19, 2), (20, 4), (40, 8)], [(0, 0.0, 2.0, 3), (1, 2.0, 4.0, 12)]),
        ([(-30, 3)], [(0, -3.5, -3.0, 0), (1, -3.0, -2.5, 3)]),
        ([], []),
    ],
)
def test_histogram_assigns_edge_values_to_upper_bin(spark, counts, expected):
    df = table(spark, "value bigint, n bigint", counts)
    assert collect_sorted_rows(integer_histogram(df, unit=10, n_bins=2)) == expected


def test_shared_histograms_span_both_columns_of_each_group(spark):
    rows = [("wide", 0.0, 3.0), ("wide", 1.0, 4.0), (None, 7.0, 7.0)]
    df = table(spark, "k string, a double, b double", rows)
    assert collect_sorted_rows(
        shared_bin_histograms(df, ["a", "b"], ["k"], n_bins=2)
    ) == [
        (None, 0, 6.5, 0, 0),
        (None, 1, 7.0, 1, 1),
        ("wide", 0, 0.0, 2, 0),
        ("wide", 1, 2.0, 0, 2),
    ]
    assert collect_sorted_rows(shared_bin_histograms(df, ["a", "b"], n_bins=2)) == [
        (0, 0.0, 2, 1),
        (1, 3.5, 1, 2),
    ]


@pytest.mark.parametrize("n_rows", [0, 3, 8, 10, 25])
def test_head_and_tail_do_not_duplicate_rows(spark, n_rows):
    rows = [(i // 4, None if i % 4 < 2 else i) for i in range(n_rows)]
    result = head_and_tail(table(spark, "a int, b int", rows[::-1]), ["a"])
    assert collect_sorted_rows(result) == [
        (i, *row) for i, row in enumerate(rows) if i < 5 or i >= n_rows - 5
    ]


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    top = top_n_per_group(
        spark.range(1000).selectExpr("id % 2 AS k", "id"), ["k"], [desc("id")], 2
    )
    assert collect_sorted_rows(top) == [
        (0, 996, 2),
        (0, 998, 1),
        (1, 997, 2),
        (1, 999, 1),
    ]
    assert "row_number(), 2, Partial" in get_final_plan(top)

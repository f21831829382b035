import random

import pytest

from ridespan.operators.curves import simulate_early_stopping, find_curve_minima
from ridespan.operators.metrics import compute_regression_metrics
from ridespan.plans.experiments import early_stopping
from tests.helpers import INF, NAN, get_final_plan, table, collect_sorted_rows

CURVES_SCHEMA = "run int, step bigint, loss double"


def test_regression_metrics_including_undefined_cases(spark):
    groups = {
        "a plain": [(1.0, 2.0), (3.0, 3.0), (5.0, 2.0), (7.0, 7.0), (9.0, NAN)],
        "b constant and right": [(0.1, 0.1)] * 23,
        "c constant and wrong": [(0.1, 1.1)] * 23,
        "d single": [(1.0, 3.0)],
        "e unscored": [(None, 1.0), (1.0, None), (1.0, INF), (1.0, -INF)],
    }
    rows = [(name, *pair) for name, pairs in groups.items() for pair in pairs]
    df = table(spark, "k string, y double, prediction double", rows).repartition(7)
    metrics_df = compute_regression_metrics(df, "y", keys=["k"])
    actual = collect_sorted_rows(
        metrics_df.select("k", "n_rows", "n_scored", "mse", "rmse", "mae", "r2")
    )
    assert [row[1:] for row in actual] == [
        pytest.approx((5, 4, 2.5, 2.5**0.5, 1.0, 0.5)),
        (23, 23, 0.0, 0.0, 0.0, 1.0),
        pytest.approx((23, 23, 1.0, 1.0, 1.0, 0.0)),
        (1, 1, 4.0, 2.0, 2.0, None),
        (4, 0, None, None, None, None),
    ]


def test_find_curve_minima_breaks_ties_by_earliest_step(spark):
    curves_df = table(
        spark, CURVES_SCHEMA, [(1, 0, 3.0), (1, 4, 1.0), (1, 9, 1.0), (1, 11, 2.0)]
    )
    assert collect_sorted_rows(find_curve_minima(curves_df, "run")) == [
        (1, 4, 4, 1.0, 11, 2.0)
    ]


def test_early_stopping_scans_curves_once(spark, small_dir):
    assert get_final_plan(early_stopping(spark, small_dir)).count("FileScan") == 1


def walk(curve, patience):
    """Simulate early stopping on one loss curve sequentially, as a reference implementation."""
    min_loss = min(loss for _, loss in curve)
    best_step, best_loss = curve[0]
    for step, loss in curve:
        if loss < best_loss:
            best_step, best_loss = step, loss
        elif step - best_step >= patience:
            return True, step, best_step, best_loss, min_loss
    return False, step, best_step, best_loss, min_loss


@pytest.mark.parametrize("last_step, patience", [(150, 12), (60_000, 5000)])
def test_early_stopping_matches_sequential_reference(spark, last_step, patience):
    rng, curves = random.Random(patience), []
    for _ in range(60):
        steps = sorted(rng.sample(range(last_step), rng.randint(1, 80)))
        slope = rng.random()
        curves.append(
            [(s, float(rng.randrange(4) - int(i * slope))) for i, s in enumerate(steps)]
        )
    curves_df = table(
        spark,
        CURVES_SCHEMA,
        [(run, *p) for run, curve in enumerate(curves) for p in curve],
    )
    expected = [(run, *walk(curve, patience)) for run, curve in enumerate(curves)]
    assert {stopped for _, stopped, *_ in expected} == {True, False}
    assert (
        collect_sorted_rows(simulate_early_stopping(curves_df, "run", patience))
        == expected
    )

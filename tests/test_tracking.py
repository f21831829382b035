import numpy as np
import pytest

from ridespan.plans import experiments, sql
from tests.helpers import run_sql, table

# Theoretical cumulative distribution function (CDF) of each hyperparameter.
DISTRIBUTIONS = {
    "depth": lambda x: (x - 3) / 3,
    "learning_rate": lambda x: np.log(x / 0.03) / np.log(0.2 / 0.03),
    "iterations": lambda x: np.minimum((x + 25 - 300) / 300, 1),
    "l2_leaf_reg": lambda x: np.log(x) / np.log(20),
    "min_data_in_leaf": lambda x: np.minimum((x + 50 - 100) / 1900, 1),
    "random_strength": lambda x: (x - 0.5) / 1.5,
    "bagging_temperature": lambda x: x,
    "grow_policy": lambda x: x.map({"Depthwise": 0.5, "SymmetricTree": 1}),
}


def assert_within_search_space(candidates):
    for name, cdf in DISTRIBUTIONS.items():
        assert cdf(candidates[name]).between(0, 1, inclusive="right").all(), name
    assert set(candidates.iterations) <= set(range(300, 601, 50))
    assert set(candidates.min_data_in_leaf) <= set(range(100, 2001, 100))


def make_search_runs(spark, n_runs):
    return spark.range(n_runs).selectExpr("string(id) AS run_id")


def test_sampled_candidates_match_expected_distributions(spark, small_dir):
    candidates = experiments.sample_search_space(spark, small_dir).toPandas()
    runs = run_sql(
        small_dir, "SELECT run_id FROM tracked_runs WHERE parent_run_id IS NULL"
    )
    expected = [
        (run_id, trial) for run_id in runs["run_id"].to_pylist() for trial in range(30)
    ]
    assert sorted(zip(candidates.run_id, candidates.trial)) == sorted(expected)
    assert_within_search_space(candidates)
    assert candidates.learning_rate.is_unique
    for name, cdf in DISTRIBUTIONS.items():
        empirical_cdf = candidates[name].rank(method="max") / len(candidates)
        assert (empirical_cdf - cdf(candidates[name])).abs().max() < 2.5 / np.sqrt(
            len(candidates)
        ), name
    corr_matrix = candidates.corr(numeric_only=True).to_numpy()
    assert np.abs(corr_matrix - np.eye(len(corr_matrix))).max() < 0.08

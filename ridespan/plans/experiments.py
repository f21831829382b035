"""Experiment tracking jobs for recorded runs, trials and loss curves."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ridespan.learning.settings import SEARCH
from ridespan.operators.curves import simulate_early_stopping, find_curve_minima
from ridespan.plans.data_folder import read_table
from ridespan.session import new_temp_path, run_in_parallel
from ridespan.sources.csv_export import read_csv, write_csv
from ridespan.sources.tables import StoredTable
from ridespan.tracking.proposals import propose_trials
from ridespan.tracking.runs import as_params, curve_points, leaderboard, newest_runs
from ridespan.tracking.space import SEARCH_SPACE, TRIALS_PER_SEARCH, sample_candidates
from ridespan.tracking.store import ParamTable, RunStore
from ridespan.tracking.trials import (
    SUMMARY_COLUMNS,
    best_trials,
    decode_trials,
    losses_by_band,
    pending_trials,
    returns_on_budget,
)

log = logging.getLogger(__name__)

_RMSE_NAMES = {
    "best_step": "best_iteration",
    "best_loss": "best_rmse",
    "last_loss": "last_rmse",
    "full_best_loss": "full_best_rmse",
}


def _read_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_trials(read_table(spark, data_dir, "search_trials"))


def _read_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return curve_points(read_table(spark, data_dir, "run_metrics"), "curve_rmse")


def best_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's iteration with the lowest validation loss, for truncating its model."""
    return find_curve_minima(
        _read_curves(spark, data_dir), "run_id"
    ).withColumnsRenamed(_RMSE_NAMES)


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate early stopping (patience 50) on each curve and compare with its overall minimum."""
    stop_points = simulate_early_stopping(
        _read_curves(spark, data_dir), "run_id", SEARCH.patience
    )
    return stop_points.withColumnsRenamed(_RMSE_NAMES)


def sample_search_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 30 reproducible random candidates for each top-level run."""
    runs = read_table(spark, data_dir, "tracked_runs")
    return sample_candidates(runs.filter("parent_run_id IS NULL"))


def propose_next_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample each search's next candidate from low-loss regions of the search space."""
    return propose_trials(_read_trials(spark, data_dir))


def decode_trial_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the sampler's raw trial records into model hyperparameters."""
    return _read_trials(spark, data_dir).drop("loss")


def export_trials_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a summary of all trials to CSV and read it back."""
    path = new_temp_path(spark, "trials-csv")
    write_csv(_read_trials(spark, data_dir).select("run_id", *SUMMARY_COLUMNS), path)
    return read_csv(spark, path)


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial and its parameters for each recorded search."""
    return best_trials(_read_trials(spark, data_dir))


def search_budget_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report search convergence after 5 to 30 trials to help set the next trial budget."""
    return returns_on_budget(
        _read_trials(spark, data_dir), range(5, TRIALS_PER_SEARCH + 1, 5)
    )


def parameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loss in each third of every parameter's range to help narrow the search space."""
    return losses_by_band(_read_trials(spark, data_dir), n_bands=3)


def resume_stopped_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending trials of stopped searches so they can resume without repeating work."""
    return pending_trials(
        _read_trials(spark, data_dir), read_table(spark, data_dir, "tracked_runs")
    )


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run per experiment and run name, which is the one to resume."""
    return newest_runs(read_table(spark, data_dir, "tracked_runs"))


def log_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the recorded runs to a new store in two sessions and read back their state."""
    path = new_temp_path(spark, "runs")
    metrics = read_table(spark, data_dir, "run_metrics")
    is_before_cutoff = expr("logged_at < TIMESTAMP_NTZ '2025-06-01 00:00:00'")

    store = RunStore(spark, path)
    store.log_runs(read_table(spark, data_dir, "tracked_runs"))
    run_in_parallel(
        spark,
        lambda: store.log_params(read_table(spark, data_dir, "run_params")),
        lambda: store.log_metrics(metrics.filter(is_before_cutoff)),
    )

    reopened_store = RunStore(spark, path)
    reopened_store.log_metrics(metrics.filter(~is_before_cutoff))
    return reopened_store.state()


def log_best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each search's best parameters into its run without overwriting logged values."""
    path = new_temp_path(spark, "params")
    table = ParamTable(spark, f"{path}/merged")
    table.merge(read_table(spark, data_dir, "run_params"), origin="stored")

    runs = read_table(spark, data_dir, "tracked_runs")
    best_run_trials = best_trials(_read_trials(spark, data_dir)).join(
        runs, "run_id", "left_semi"
    )
    already_logged = table.merge(
        as_params(best_run_trials, list(SEARCH_SPACE)), origin="added"
    )
    report = StoredTable(spark, f"{path}/already_logged")
    report.write(already_logged)
    log.info(
        "Best parameters whose name was already logged are listed in %s", report.path
    )

    return table.read().selectExpr(
        "run_id",
        "param_name",
        "origin",
        "param_value",
        "if(origin = 'stored', param_value, NULL) AS stored_value",
        "if(origin = 'added', try_cast(param_value AS DOUBLE), NULL) AS added_number",
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three child runs per search with their metrics and main parameters."""
    return leaderboard(
        read_table(spark, data_dir, "tracked_runs"),
        read_table(spark, data_dir, "run_params"),
        read_table(spark, data_dir, "run_metrics"),
        metric_names=["val_rmse", "val_mae", "val_r2"],
        param_names=["depth", "learning_rate", "iterations"],
        n_places=3,
    )

"""Gradient boosting as a series of Spark aggregations over the full dataset.

MLlib's ``GBTRegressor`` has no early-stopping patience, cannot be truncated to its best iteration,
and scans the data once per level of every tree: 4,000 times for 500 trees of depth 8. Here tree
construction is pipelined: each pass starts one tree, adds a level to every in-progress tree and
completes the oldest, so the same fit takes 508 passes. Multiple fits on the same data, such as
hyperparameter search trials, share their passes.

Splits at every level are selected using all features and all training rows. A tree's last level
and leaf values are fitted to the residuals of all earlier trees, and the leaves are scaled by
exactly the learning rate (Friedman, Annals of Statistics 2001). Its upper levels use provisional
residuals, because the few trees immediately before it are still growing.

In each pass, every partition builds residual histograms by tree, node and bin. Only these partial
sums are shuffled. Executors merge them and select the splits, so the driver collects only the
model. As in MLlib, passes run on an RDD of blocks, because planning a query for each pass would
take longer than executing it.
"""

from __future__ import annotations

import logging
import math
import pickle
import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, col, count, var_pop

import ridespan.learning
from ridespan.learning import tasks
from ridespan.learning.settings import Settings
from ridespan.learning.trees import Tree, predict, to_bins
from ridespan.operators.columns import named
from ridespan.operators.quantiles import equal_frequency_borders
from ridespan.operators.split import DRAW, IS_VAL
from ridespan.session import (
    MAX_PARALLEL_JOBS,
    LoopState,
    checkpoint_table,
    run_in_parallel,
    staged_briefly,
)

log = logging.getLogger(__name__)

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(ridespan.learning)

LOG_INTERVAL = 100
_MAX_FEATURES = 256
# Tasks reapply completed trees on every pass; at this many trees, caching residuals is cheaper.
_RESIDUAL_UPDATE_INTERVAL = 6
_UPDATES_PER_CHECKPOINT = 8
# Histogram overhead dominates smaller tasks; larger tasks are too expensive to retry.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 24_000, 8_000_000
# At this size, a task spends far longer scanning rows than shuffling its partial sums.
_TARGET_ROWS_PER_TASK = 150_000
# Maximum number of partial sums per tree that a single task merges.
_FAN_IN = 512
# Number of histogram cells that justifies an additional reduce task.
_MERGED_CELLS = 2**20


@dataclass(frozen=True)
class Ensemble:
    """A fitted tree ensemble. Its size depends on the settings, not on the row count."""

    borders: Sequence[Sequence[float]]
    base: float
    trees: Sequence[Tree]

    def prediction(self, features: Sequence[str | Column]) -> Column:
        """Build the prediction column from nullable numeric features given in training order."""
        borders = self.borders
        base = self.base
        trees = self.trees

        @arrow_udf("double")
        def boosted_trees(*columns: pa.Array) -> pa.Array:
            bins = to_bins(
                [column.to_numpy(zero_copy_only=False) for column in columns], borders
            )
            return pa.array(base + predict(bins, trees))

        columns = (
            named(feature) if isinstance(feature, str) else feature
            for feature in features
        )
        return boosted_trees(*(column.cast("double") for column in columns))


@dataclass(frozen=True)
class BoostingResult:
    """The full ensemble from a fit, with the RMSE after each iteration."""

    ensemble: Ensemble
    train_curve: Sequence[float]
    val_curve: Sequence[float]
    """Empty if there were no validation rows."""
    val_mae_curve: Sequence[float]
    """Validation MAE after each iteration."""

    @property
    def best_iteration(self) -> int:
        """The first iteration with the lowest validation RMSE, or the last without validation."""
        return (
            int(np.argmin(self.val_curve))
            if self.val_curve
            else len(self.train_curve) - 1
        )

    def best_ensemble(self) -> Ensemble:
        """Return the ensemble truncated to its best iteration."""
        return replace(
            self.ensemble, trees=self.ensemble.trees[: self.best_iteration + 1]
        )


@dataclass(frozen=True)
class BinnedDataset:
    """A checkpointed dataset binned to one byte per feature, reusable across fits."""

    spark: SparkSession
    blocks: RDD[tasks.Block]
    n_partitions: int
    borders: Sequence[Sequence[float]]
    border_count: int
    n_train: int
    n_val: int
    train_mean: float
    train_variance: float
    val_variance: float | None

    @property
    def n_tasks(self) -> int:
        """The number of scan tasks. Small datasets use one, as a second isn't worth the shuffle."""
        is_small = (
            self.n_partitions <= 2
            and self.n_train + self.n_val <= 2 * _TARGET_ROWS_PER_TASK
        )
        return 1 if is_small else self.n_partitions


def _choose_num_partitions(spark: SparkSession, n_rows: int, n_jobs: int = 1) -> int:
    """Return the partition count per pass when ``n_jobs`` concurrent jobs share the cluster."""
    cores_per_job = math.ceil(spark.sparkContext.defaultParallelism / n_jobs)
    target_partitions = min(cores_per_job, math.ceil(n_rows / _MIN_TASK_ROWS))
    return max(2, target_partitions, math.ceil(n_rows / _MAX_TASK_ROWS))


def bin_rows(
    df: DataFrame, features: Sequence[str], label: str, border_count: int
) -> BinnedDataset:
    """Bin numeric features using borders computed from the training rows.

    ``df`` must have the ``DRAW`` and ``IS_VAL`` columns. Unlabelled rows are dropped, and the rest
    are repartitioned by their random draw so that tasks are balanced regardless of input skew.
    """
    if not 1 <= len(features) <= _MAX_FEATURES:
        raise ValueError(
            f"Boosting takes 1 to {_MAX_FEATURES} features, not {len(features)}"
        )
    aliases = [f"x{index}" for index in range(len(features))]
    feature_cols = [
        named(name).cast("double").alias(alias)
        for name, alias in zip(features, aliases)
    ]
    labelled_df = df.select(
        IS_VAL, DRAW, named(label).cast("double").alias("y"), *feature_cols
    )
    with staged_briefly(labelled_df.filter("y IS NOT NULL")) as staged_df:
        return _bin_staged_rows(staged_df, aliases, border_count)


def _bin_staged_rows(
    df: DataFrame, features: Sequence[str], border_count: int
) -> BinnedDataset:
    split_stats = df.groupBy(IS_VAL).agg(count("*"), avg("y"), var_pop("y"))
    border_rows = equal_frequency_borders(
        df.filter(~col(IS_VAL)), features, border_count
    )
    # Safe to collect: two rows of statistics, and at most border_count rows per feature.
    split_stats, border_rows = run_in_parallel(
        df.sparkSession, split_stats.collect, border_rows.collect
    )
    stats_by_split = {is_val: stats for is_val, *stats in split_stats}
    if False not in stats_by_split:
        raise ValueError("There are no labelled training rows to fit")
    n_train, mean, variance = stats_by_split[False]
    n_val, _, val_variance = stats_by_split.get(True, (0, None, None))
    borders = [
        sorted(border for column, border in border_rows if column == name)
        for name in features
    ]

    n_partitions = _choose_num_partitions(df.sparkSession, n_train + n_val)
    packed_df = (
        df.repartition(n_partitions, DRAW)
        .select(IS_VAL, (df.y - mean).alias("y"), *features)
        .mapInArrow(partial(tasks.pack, borders=borders), tasks.PACKED_BLOCKS)
    )
    stats = n_train, n_val, mean, variance, val_variance
    blocks = checkpoint_table(packed_df).rdd.map(tasks.unpack)
    return BinnedDataset(
        df.sparkSession, blocks, n_partitions, borders, border_count, *stats
    )


class _FitState:
    """Training state of a single fit across passes."""

    def __init__(self, dataset: BinnedDataset, settings: Settings) -> None:
        if settings.border_count != dataset.border_count:
            raise ValueError(
                f"The rows were binned with border_count={dataset.border_count}"
            )
        self._rows = dataset
        self.settings = settings
        self._growing: dict[int, Tree] = {}
        self._trees: list[Tree] = []
        self._line = 0
        self._n_stored = 0
        self.result = BoostingResult(
            Ensemble(dataset.borders, dataset.train_mean, self._trees), [], [], []
        )
        self.finished = False
        self._begin_tree()

    @property
    def n_unstored(self) -> int:
        """The number of completed trees not yet applied to the cached residuals."""
        return len(self._trees) - self._n_stored

    def work(self) -> tasks.FitPassSpec:
        """Build this fit's specification for the next pass."""
        widths = [len(borders) + 2 for borders in self._rows.borders]
        unapplied_trees = self._trees[self._n_stored :]
        return tasks.FitPassSpec(
            self.settings, widths, self._line, unapplied_trees, self._growing
        )

    def advance(self, pass_results: Mapping[int, Any]) -> None:
        """Record the errors of the completed trees and add a level to each in-progress tree."""
        if self._trees:
            self._note_errors(*pass_results[tasks.ERRORS])
        if self.finished:
            return
        for tree_index, tree in list(self._growing.items()):
            level, means, counts = pass_results[tree_index]
            levels = (*tree.levels, level)
            self._growing[tree_index] = Tree(
                levels, self.settings.learning_rate * means, counts
            )
            if len(levels) == self.settings.depth:
                self._trees.append(self._growing.pop(tree_index))
        self._begin_tree()

    def residuals_stored(self, residual_index: int) -> None:
        """Record that each block's residuals at this index now reflect all completed trees."""
        self._line, self._n_stored = residual_index, len(self._trees)

    def _begin_tree(self) -> None:
        tree_index = len(self._trees) + len(self._growing)
        if tree_index < self.settings.iterations:
            self._growing[tree_index] = Tree(
                (), np.zeros(1), np.array([self._rows.n_train])
            )

    def _note_errors(
        self, train_error_sums: np.ndarray, val_error_sums: np.ndarray
    ) -> None:
        dataset = self._rows
        result = self.result
        iteration = len(self._trees) - 1
        result.train_curve.append(math.sqrt(train_error_sums[0] / dataset.n_train))
        if dataset.n_val:
            result.val_curve.append(math.sqrt(val_error_sums[0] / dataset.n_val))
            result.val_mae_curve.append(val_error_sums[1] / dataset.n_val)
        early_stop = iteration - result.best_iteration == self.settings.patience
        self.finished = early_stop or iteration + 1 == self.settings.iterations
        if dataset.n_val and (self.finished or iteration % LOG_INTERVAL == 0):
            log.info(
                "Iteration %d: validation RMSE %.4f", iteration, result.val_curve[-1]
            )


@cache
def _cache_pickled_function(function: Callable) -> Callable:
    """Pickle a function once and wrap it, so thousands of jobs don't re-pickle its dependencies."""
    pickled = cloudpickle.dumps(function)
    return lambda *args, **kwargs: pickle.loads(pickled)(*args, **kwargs)


def _run_pass(
    blocks: RDD, n_tasks: int, works: Sequence[tasks.FitPassSpec]
) -> list[tuple]:
    """Scan the data once and return each in-progress tree's next level and each fit's errors."""
    compute_sums = partial(_cache_pickled_function(tasks.partial_sums), works=works)
    specs_without_trees = [spec._replace(recent=(), growing={}) for spec in works]
    select_splits = partial(
        _cache_pickled_function(tasks.decide), works=specs_without_trees
    )
    if n_tasks == 1:
        return (
            blocks.coalesce(1)
            .mapPartitions(compute_sums)
            .mapPartitions(select_splits)
            .collect()
        )

    n_nodes = [len(tree.leaves) for spec in works for tree in spec.growing.values()]
    n_keys = len(n_nodes) + len(works)
    n_salts = math.ceil(n_tasks / _FAN_IN)
    n_cells = n_tasks * sum(n_nodes) * sum(works[0].widths)

    def salt_keys(
        partition_id: int, partial_sums: Iterable[tasks.Sums]
    ) -> Iterable[tuple]:
        return (((*key, partition_id % n_salts), value) for key, value in partial_sums)

    sums = blocks.mapPartitions(compute_sums)
    if n_salts > 1:
        n_reducers = min(n_tasks, n_keys * n_salts)
        sums = sums.mapPartitionsWithIndex(salt_keys).reduceByKey(np.add, n_reducers)
        sums = sums.map(lambda kv: (kv[0][:2], kv[1]))
    sums_by_tree = sums.partitionBy(
        min(n_tasks, n_keys, n_cells // _MERGED_CELLS + 1), sum
    )
    pass_results = sums_by_tree.mapPartitions(select_splits).collect()
    # Clean up now; waiting for GC would let shuffle files from hundreds of passes accumulate.
    sums_by_tree.cleanShuffleDependencies()
    return pass_results


def _advance_fits(blocks: RDD, n_tasks: int, fits: Sequence[_FitState]) -> None:
    results_by_fit = [{} for _ in fits]
    for (fit_index, tree_index), result in _run_pass(
        blocks, n_tasks, [fit.work() for fit in fits]
    ):
        results_by_fit[fit_index][tree_index] = result
    for fit, pass_results in zip(fits, results_by_fit):
        fit.advance(pass_results)


def _run_fits(
    dataset: BinnedDataset,
    fits: Sequence[_FitState],
    on_finish: Callable[[_FitState], None],
    stop_event: threading.Event,
) -> None:
    """Run shared passes until all fits finish, calling ``on_finish`` as each one completes."""
    with closing(
        LoopState(dataset.spark, dataset.blocks, _UPDATES_PER_CHECKPOINT)
    ) as blocks:
        while fits and not stop_event.is_set():
            if max(fit.n_unstored for fit in fits) >= _RESIDUAL_UPDATE_INTERVAL:
                blocks.advance(
                    partial(tasks.catch_up, works=[fit.work() for fit in fits])
                )
                for residual_index, fit in enumerate(fits):
                    fit.residuals_stored(residual_index)
            blocks.use(partial(_advance_fits, n_tasks=dataset.n_tasks, fits=fits))
            for fit in fits:
                if fit.finished:
                    on_finish(fit)
            fits = [fit for fit in fits if not fit.finished]


def _plan_parallelism(dataset: BinnedDataset, n_fits: int) -> tuple[BinnedDataset, int]:
    """Return the dataset, coalesced if beneficial, and the number of jobs to run concurrently.

    Every task emits a full set of histograms per fit, so for small datasets the cores are divided
    among fits. Large datasets keep their partitioning: if coalesced, they would be cached on only
    some executors, and the cores of a job that finishes early would sit idle.
    """
    max_jobs = min(n_fits, MAX_PARALLEL_JOBS)
    n_rows = dataset.n_train + dataset.n_val
    min_partitions = _choose_num_partitions(dataset.spark, n_rows, max(max_jobs, 1))
    n_partitions = max(min_partitions, math.ceil(n_rows / _TARGET_ROWS_PER_TASK))
    if n_partitions < dataset.n_partitions:
        blocks = dataset.blocks.coalesce(n_partitions).mapPartitions(tasks.enlarged)
        dataset = replace(dataset, blocks=blocks, n_partitions=n_partitions)
    # Oversubscribe by one job to keep the cores busy while another job is selecting splits.
    return dataset, min(
        max_jobs, dataset.spark.sparkContext.defaultParallelism // dataset.n_tasks + 1
    )


def fit_ensembles(
    dataset: BinnedDataset,
    candidates: Sequence[Settings],
    on_finish: Callable[[int, BoostingResult], None] | None = None,
) -> list[BoostingResult]:
    """Fit one ensemble per candidate, using validation rows only for metrics and early stopping.

    ``on_finish`` is called under a lock with each fit's index and result as soon as it completes.
    The dataset is cached during training; blocks lost with an executor are reloaded from the
    checkpoint.
    """
    fits = [_FitState(dataset, settings) for settings in candidates]
    callback_lock = threading.Lock()
    stop_event = threading.Event()

    def notify_finished(fit: _FitState) -> None:
        if on_finish:
            with callback_lock:
                on_finish(fits.index(fit), fit.result)

    def run_fit_group(fit_group: Sequence[_FitState]) -> None:
        try:
            _run_fits(dataset, fit_group, notify_finished, stop_event)
        except BaseException:
            stop_event.set()
            raise

    dataset, n_jobs = _plan_parallelism(dataset, len(fits))
    fits_by_cost = sorted(
        fits, key=lambda fit: fit.settings.iterations * fit.settings.depth
    )
    dataset.blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        run_in_parallel(
            dataset.spark,
            *(partial(run_fit_group, fits_by_cost[i::n_jobs]) for i in range(n_jobs)),
        )
    finally:
        dataset.blocks.unpersist()
    return [fit.result for fit in fits]

"""Spark session setup, checkpointing and staging, and concurrent job submission."""

from __future__ import annotations

import queue
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ridespan.sources.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_PARALLEL_JOBS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM never JIT-compiles longer methods, and a wide scan with five lookups can exceed this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
# In local mode, per-job overhead outweighs the cost of processing the rows.
LOCAL_SETTINGS = {
    # Training runs many short Python tasks; loopback TCP adds about 40 ms to each.
    "spark.python.unix.domain.socket.enabled": "true",
    # Reuse compiled, JIT-warmed code across monthly scans and later jobs.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with tuned defaults. The jobs also run without this tuning."""
    builder = SparkSession.builder.appName("ridespan").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks, even if most executors are not yet allocated."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    If no checkpoint directory is configured, only local mode falls back to a temporary one.
    """
    sc = spark.sparkContext
    with _folder_lock:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="ridespan-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


class LoopState:
    """The state RDD of an iterative algorithm, with each version derived from the previous one.

    Every version is cached, and a checkpoint every ``checkpoint_every`` steps bounds recomputation
    after executor loss. Neither requires the loop to run an extra action.
    """

    def __init__(
        self, spark: SparkSession, initial_rdd: RDD, checkpoint_every: int
    ) -> None:
        get_shared_dir(spark)
        self._spark = spark
        self._current = initial_rdd
        self._checkpoint_every = checkpoint_every
        self._n_steps = 0
        self._cached: list[RDD] = []
        self._own_checkpoints: list[RDD] = []

    def advance(self, step_fn: Callable[[Any], Any]) -> None:
        """Lazily map ``step_fn`` over the state; it runs as part of the next action."""
        self._current = self._current.map(step_fn).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._cached.append(self._current)
        self._n_steps += 1
        if self._n_steps % self._checkpoint_every == 0:
            self._current.checkpoint()
            self._own_checkpoints.append(self._current)

    def use(self, action: Callable[[RDD], Any]) -> Any:
        """Run an action over the entire state, then release superseded versions."""
        result = action(self._current)
        self._release(n_kept=1)
        return result

    def close(self) -> None:
        """Unpersist all versions and delete their checkpoints."""
        self._release(n_kept=0)

    def _release(self, n_kept: int) -> None:
        while len(self._cached) > n_kept:
            self._cached.pop(0).unpersist()
        while len(self._own_checkpoints) > n_kept:
            if checkpoint_path := self._own_checkpoints.pop(0).getCheckpointFile():
                file_system, path = resolve_hadoop_path(self._spark, checkpoint_path)
                file_system.delete(path, True)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like :func:`checkpoint_table`, but as Parquet to allow column pruning."""
    return _write_and_reload(df, new_temp_path(df.sparkSession, "staged"))


@contextmanager
def staged_briefly(df: DataFrame) -> Iterator[DataFrame]:
    """Stage ``df`` like :func:`stage_to_parquet`, deleting the staging directory on exit."""
    staging_dir = new_temp_path(df.sparkSession, "staged")
    try:
        yield _write_and_reload(df, staging_dir)
    finally:
        file_system, path = resolve_hadoop_path(df.sparkSession, staging_dir)
        file_system.delete(path, True)


def make_rolling_stager(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Return a :func:`stage_to_parquet` for loops; each completed write deletes the prior one."""
    staging_dirs = []

    def stage(state: DataFrame) -> DataFrame:
        staging_dir = new_temp_path(spark, "staged")
        staged_df = _write_and_reload(state, staging_dir)
        if staging_dirs:
            file_system, path = resolve_hadoop_path(spark, staging_dirs.pop())
            file_system.delete(path, True)
        staging_dirs.append(staging_dir)
        return staged_df

    return stage


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Submit independent Spark jobs concurrently and return their results in order."""
    if len(jobs) == 1:
        return [jobs[0]()]
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


@contextmanager
def background_writer(
    spark: SparkSession, write: Callable[[list], None]
) -> Iterator[Callable[[Any], None]]:
    """Yield a non-blocking function that enqueues records for a background writer thread.

    The thread calls ``write`` with all records queued since its last call. Exiting the block waits
    for pending writes, even on an exception. A write error is raised on the next enqueue, or
    otherwise on exit.
    """
    pending, futures = queue.SimpleQueue(), []

    def flush() -> None:
        if records := [pending.get() for _ in range(pending.qsize())]:
            write(records)

    def enqueue(record: Any) -> None:
        pending.put(record)
        futures.append(pool.submit(flush_in_session))
        for future in filter(Future.done, futures):
            future.result()

    flush_in_session = inheritable_thread_target(spark)(flush)
    with ThreadPoolExecutor(1) as pool:
        yield enqueue
    for future in futures:
        future.result()

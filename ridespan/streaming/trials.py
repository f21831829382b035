"""Live tracking of hyperparameter searches: each trial is logged as soon as its record arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from ridespan.session import staged_briefly
from ridespan.sources.csv_export import write_csv
from ridespan.streaming.files import Sink
from ridespan.tracking.children import log_trials, trial_progress
from ridespan.tracking.runs import FAILED, FINISHED
from ridespan.tracking.space import SEARCH_SPACE
from ridespan.tracking.store import RunStore
from ridespan.tracking.trials import FAIL, OK, SUMMARY_COLUMNS, decode_trials


class TrialTracker(Sink):
    """Logs a stream of sampler records as child runs and exports them to CSV for other tools.

    The run store is at ``<path>/table``. A plain CSV read of ``<path>/trials_csv`` returns each
    completed trial exactly once, because a replayed batch overwrites the same files. Records of
    incomplete trials are ignored, as are later records of an already completed trial.
    """

    def __init__(self, records: DataFrame, path: str, experiment: str) -> None:
        completed_records = records.filter(col("outcome.status").isin(OK, FAIL))
        trials = decode_trials(completed_records, keep=["booked_at", "outcome.status"])
        super().__init__(trials.dropDuplicates(["run_id", "trial"]), path)
        self.store = RunStore(self._spark, self._table_path)
        self.csv_path = f"{path}/trials_csv"
        self._experiment = experiment

    def read(self) -> DataFrame:
        status = when(col("status") == FINISHED, OK).otherwise(FAIL)
        progress = trial_progress(self.store).withColumnRenamed("run_status", "status")
        return progress.withColumn("status", status)

    def _writer(self) -> DataStreamWriter:
        return self._stream.writeStream.foreachBatch(self._record)

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        run_columns = {
            "start_time": col("booked_at"),
            "end_time": lit(None).cast("timestamp_ntz"),
            "run_status": when(col("status") == OK, FINISHED).otherwise(FAILED),
            "val_rmse": col("loss"),
        }
        with staged_briefly(batch_df) as trials:
            runs = trials.withColumns(run_columns)
            log_trials(
                self.store, runs, self._experiment, list(SEARCH_SPACE), ["val_rmse"]
            )
            write_csv(
                trials.select("run_id", *SUMMARY_COLUMNS),
                self.csv_path,
                f"batch{batch_id:08d}",
            )

"""A streaming Parquet source, and sinks with exactly-once semantics across restarts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ridespan.sources.buckets import BucketedTable


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a landing directory of Parquet files, or a single file, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark skips late files modified more than a week before the newest file.
    reader = reader.option("maxFileAge", "36500d")
    # The file source requires a directory or a glob. A single-name glob matches a file or directory.
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


class Sink(ABC):
    """Base class for sinks that write to ``<path>/table`` and checkpoint to ``<path>/progress``."""

    def __init__(self, stream: DataFrame, path: str) -> None:
        self._stream = stream
        self._spark = stream.sparkSession
        self._table_path = f"{path}/table"
        self._progress_path = f"{path}/progress"

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from the last checkpoint.

        With a ``trigger_interval`` such as ``"1 minute"``, the query keeps polling for new files.
        Otherwise, it processes the available files and stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self._writer()
            .trigger(**trigger)
            .start(checkpointLocation=self._progress_path)
        )

    def catch_up(self) -> DataFrame:
        """Process all available files and return the output table."""
        self.start().awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer, configured except for its trigger and checkpoint location."""


class AppendSink(Sink):
    """Appends rows using Spark's file sink, whose metadata log hides uncommitted files."""

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._stream.schema).parquet(self._table_path)

    def _writer(self) -> DataStreamWriter:
        return self._stream.writeStream.format("parquet").option(
            "path", self._table_path
        )


class UpsertSink(Sink):
    """Upserts the rows of a streaming aggregation that changed in each micro-batch.

    Only the affected buckets are rewritten. The SQL expression ``bucket_by`` maps rows to buckets.
    """

    def __init__(
        self, stream: DataFrame, path: str, keys: Sequence[str], bucket_by: str
    ) -> None:
        super().__init__(stream, path)
        schema = stream.schema.toDDL()
        self._table = BucketedTable(
            self._spark, self._table_path, schema, keys, bucket_by
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self) -> DataStreamWriter:
        return self._stream.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, batch_df: DataFrame, _batch_id: int) -> None:
        # Rows hold full aggregates rather than deltas, so replaying a batch is idempotent.
        self._table.upsert(batch_df)

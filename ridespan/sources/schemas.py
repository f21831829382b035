"""Infer the schemas of many Parquet files without running one Spark job per file.

Each schema inference costs a Spark job. Instead, a single job reads all footers on the executors
and returns a digest of each schema, and Spark then infers the schema of one file per digest.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ridespan.operators.literals import create_literal_table
from ridespan.session import MAX_PARALLEL_JOBS, run_in_parallel
from ridespan.sources.files import to_arrow_uri

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# If a footer has this metadata key, Spark uses its value instead of the Parquet types.
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"


def _compute_schema_digest(uri: str) -> str | None:
    """Hash the footer metadata that determines Spark's schema. For a directory, use its first file.

    Returns None for paths only Spark can resolve: globs, nested directories or unknown file systems.
    """
    try:
        file_system, path = FileSystem.from_uri(uri)
        if not file_system.get_file_info(path).is_file:
            listing = file_system.get_file_info(FileSelector(path))
            entries = [
                entry for entry in listing if not entry.base_name.startswith((".", "_"))
            ]
            if not entries or not all(entry.is_file for entry in entries):
                return None
            path = min(entry.path for entry in entries)
        footer = pq.read_metadata(path, filesystem=file_system)
    except (OSError, pa.ArrowException):
        return None
    # Skip the first line, which only identifies the Python object.
    schema_bytes = str(footer.schema).partition("\n")[2].encode()
    return hashlib.sha256(
        schema_bytes + (footer.metadata or {}).get(_SPARK_SCHEMA_KEY, b"")
    ).hexdigest()


def _compute_schema_digests(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, str | None]:
    def compute_batch_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = pa.array(
                map(_compute_schema_digest, batch["uri"].to_pylist()), pa.string()
            )
            yield pa.record_batch({"path": batch["path"], "digest": digests})

    entries = ({"path": path, "uri": to_arrow_uri(spark, path)} for path in paths)
    paths_df = create_literal_table(spark, entries, "path string, uri string")
    return dict(
        paths_df.mapInArrow(
            compute_batch_digests, "path string, digest string"
        ).collect()
    )


def read_schemas(spark: SparkSession, paths: Sequence[str]) -> list[StructType]:
    """Return the schema that Spark infers for each Parquet file or directory."""
    unique_paths = list(dict.fromkeys(paths))
    digests = (
        _compute_schema_digests(spark, unique_paths)
        if len(unique_paths) > MAX_PARALLEL_JOBS
        else {}
    )
    schema_keys = [digests.get(path) or path for path in paths]
    sample_paths = dict(zip(schema_keys, paths))
    sample_dfs = run_in_parallel(
        spark, *(partial(spark.read.parquet, path) for path in sample_paths.values())
    )
    schemas = {key: df.schema for key, df in zip(sample_paths, sample_dfs)}
    return [schemas[key] for key in schema_keys]

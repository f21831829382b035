"""Run NumPy code over documents in size-bounded batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridespan.llm.documents import KeepColumns, text_bytes
from ridespan.operators.columns import named

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Just under a power of two, since Arrow's buffers grow by doubling.
BATCH_BYTES = 8_000_000
CHUNK_BYTES = 2**20
MAX_SHARED_BYTES = 2**29
_ROW_BYTES = 64


def map_texts(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` to text rows, limiting each batch to a few megabytes.

    A task holds several off-heap copies of a batch, and Spark's default limit allows large document
    batches. This function therefore lowers the session's limit, unless the user has set one.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONF, None) is None:
        conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], n_bytes: int = CHUNK_BYTES
) -> Batches:
    """Yield chunks with up to ``n_bytes`` of ``text``. An oversized row gets its own chunk."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        start = 0
        while start < len(batch):
            stop_within_limit = (
                np.searchsorted(offsets, offsets[start] + n_bytes, "right") - 1
            )
            stop = max(start + 1, stop_within_limit)
            yield batch.slice(start, stop - start)
            start = stop


def annotate(
    docs: DataFrame,
    schema: str,
    compute_columns: Callable[[pa.RecordBatch], Sequence[Any]],
    keep: KeepColumns = None,
    chunk_bytes: int = CHUNK_BYTES,
    **inputs: Column,
) -> DataFrame:
    """Add the ``schema`` columns by calling ``compute_columns`` on each chunk, without a shuffle.

    Each chunk contains the ``inputs`` columns and ``text`` as non-null bytes.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(added_schema).types
    requested_cols = docs.columns if keep is None else keep
    passthrough_cols = [
        name for name in requested_cols if name.lower() not in added_schema.names
    ]
    input_df = docs.select(
        *(
            named(name).alias(f"_{position}")
            for position, name in enumerate(passthrough_cols)
        ),
        *(
            column.alias(name)
            for name, column in {"text": text_bytes(), **inputs}.items()
        ),
    )
    output_schema = StructType(
        input_df.schema.fields[: len(passthrough_cols)] + added_schema.fields
    )

    def annotate_batches(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, chunk_bytes):
            columns = [
                pa.array(values, dtype)
                for values, dtype in zip(compute_columns(chunk), arrow_types)
            ]
            yield pa.record_batch(
                chunk.columns[: len(passthrough_cols)] + columns, output_schema.names
            )

    return map_texts(input_df, annotate_batches, output_schema).toDF(
        *passthrough_cols, *added_schema.names
    )


class _PickleByValue:
    """Wrapper that unpickles as the original object, even where its class cannot be imported."""

    def __init__(self, pickled: bytes) -> None:
        self._pickled = pickled

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model to executors. Raises if its pickled size exceeds ``MAX_SHARED_BYTES``."""
    pickled = cloudpickle.dumps(model)
    if len(pickled) > MAX_SHARED_BYTES:
        raise ValueError(f"A model of {len(pickled):,} bytes is too large to broadcast")
    return spark.sparkContext.broadcast(_PickleByValue(pickled))

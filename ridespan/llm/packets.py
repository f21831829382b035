"""Shuffle large numbers of small records as compressed packets instead of individual Spark rows.

With one record per word or per few dozen bytes of text, row overhead would make the shuffle many
times larger than the corpus. Instead, each task packs all its records for a bucket into a single
compressed value, which Spark shuffles and groups.

The bucket count grows with the corpus, but a task's buffer size is fixed. To keep packets large,
a task writes to at most ``MAX_FAN_OUT`` spans of buckets, and later shuffle stages subdivide each
span in the same way. Two stages cover 16 million buckets. Routing does not affect which records a
bucket receives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from ridespan.llm.arrays import (
    coalesce_arrays,
    run_starts,
    hash_int64,
    sum_values_by_key,
)
from ridespan.llm.batches import Batches, map_texts

PACKET_SCHEMA = "bucket bigint, packet binary"
MAX_FAN_OUT = 4096

Columns = Sequence[np.ndarray]
Sums = tuple[np.ndarray, np.ndarray]

_MIN_BUCKETS = 64
_BUFFER_ROWS = 2**20
_SUM_DTYPE = np.dtype([("key", "<i8"), ("amount", "<i8")])


def bucket_count(n_records: int, records_per_bucket: int = _BUFFER_ROWS) -> int:
    """Return a bucket count large enough for each bucket to fit in a task's memory."""
    return max(_MIN_BUCKETS, -(-n_records // records_per_bucket))


def _bucket_spans(n_buckets: int) -> list[int]:
    """Return the number of buckets per packet at each shuffle stage, ending with 1."""
    spans = [1]
    while spans[0] * MAX_FAN_OUT < n_buckets:
        spans.insert(0, spans[0] * MAX_FAN_OUT)
    return spans


def _with_bucket_field(layout: np.dtype) -> np.dtype:
    """Add a destination ``bucket`` field to the layout, for records that need further routing."""
    return np.dtype([*layout.descr, ("bucket", "<i8")])


def _pack(
    buckets: np.ndarray, columns: Columns, layout: np.dtype, span: int
) -> pa.RecordBatch:
    """Build one compressed packet per span of buckets, with records transposed into byte planes."""
    if span > 1:
        buckets, columns, layout = (
            buckets // span,
            [*columns, buckets],
            _with_bucket_field(layout),
        )
    order = np.argsort(buckets, kind="stable")
    starts = run_starts(buckets[order])
    records = np.rec.fromarrays([column[order] for column in columns], dtype=layout)
    rows = np.frombuffer(records, np.uint8).reshape(-1, layout.itemsize)
    compress = zstandard.ZstdCompressor(level=1).compress
    packets = [compress(part.T.tobytes()) for part in np.split(rows, starts)[1:]]
    bucket_ids = buckets[order[starts]].astype(np.int64)
    return pa.record_batch(
        {"bucket": bucket_ids, "packet": pa.array(packets, pa.binary())}
    )


def pack(
    keys: np.ndarray, columns: Columns, layout: np.dtype, n_buckets: int
) -> pa.RecordBatch:
    """Hash-partition records into buckets by 64-bit key and pack them for :func:`route_packets`."""
    buckets = (hash_int64(keys) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    return _pack(buckets, columns, layout, _bucket_spans(n_buckets)[0])


def unpack(batches: Batches, layout: np.dtype) -> Iterator[list[np.ndarray]]:
    """Decompress each packet and yield its columns."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for packet in batch["packet"]:
            planes = np.frombuffer(decompress(packet.as_py()), np.uint8)
            records = np.frombuffer(
                planes.reshape(layout.itemsize, -1).T.tobytes(), layout
            )
            yield [records[name] for name in layout.names]


def reduce_by_bucket(
    df: DataFrame, reducer: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Group rows by ``bucket`` and stream each group through ``reducer``."""

    # These type hints make Spark stream each group instead of loading it all into memory.
    def reduce_group(batches: Batches) -> Batches:
        return reducer(batches)

    return df.groupBy("bucket").applyInArrow(reduce_group, schema)


def _repack(
    layout: np.dtype, span: int, combine: Callable, batches: Batches
) -> Batches:
    for records in coalesce_arrays(
        unpack(batches, _with_bucket_field(layout)), _BUFFER_ROWS
    ):
        *columns, buckets = combine(records)
        yield _pack(buckets, columns, layout, span)


def route_packets(
    packets: DataFrame,
    layout: np.dtype,
    n_buckets: int,
    combine: Callable[[Columns], Columns] = list,
) -> DataFrame:
    """Shuffle and repack packets until each contains the records of a single bucket.

    ``combine`` may merge records at each stage; their last column is the destination bucket. Spans
    are salted with the source partition ID, which spreads each span across many tasks and keeps
    routing deterministic on retry.
    """
    for span, next_span in pairwise(_bucket_spans(n_buckets)):
        salted_bucket = col("bucket") * span + spark_partition_id() % span
        repack = partial(_repack, layout, next_span, combine)
        packets = reduce_by_bucket(
            packets.withColumn("bucket", salted_bucket), repack, PACKET_SCHEMA
        )
    return packets


def pack_sums(chunks: Iterable[Sums], n_buckets: int, ignored_bits: int = 0) -> Batches:
    """Pre-aggregate values by key within a task and pack the partial sums for :func:`route_sums`.

    Keys that differ only in their lowest ``ignored_bits`` bits go to the same bucket.
    """
    for keys, values in coalesce_arrays(chunks, _BUFFER_ROWS):
        keys, values = sum_values_by_key(keys, values)
        yield pack(keys >> ignored_bits, [keys, values], _SUM_DTYPE, n_buckets)


def _combine_sums(records: Columns) -> Columns:
    keys, values, buckets = records
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return (
        keys[order[starts]],
        np.add.reduceat(values[order], starts),
        buckets[order[starts]],
    )


def route_sums(packets: DataFrame, n_buckets: int) -> DataFrame:
    """Route partial sums, combining them at each shuffle stage to reduce skew from hot keys."""
    return route_packets(packets, _SUM_DTYPE, n_buckets, _combine_sums)


def merge_sums(batches: Batches) -> Sums:
    """Return a bucket's sorted keys and their totals. Memory scales with the distinct key count."""
    keys = totals = np.zeros(0, np.int64)
    for new_keys, new_values in coalesce_arrays(
        unpack(batches, _SUM_DTYPE), _BUFFER_ROWS
    ):
        keys, totals = sum_values_by_key(
            np.append(keys, new_keys), np.append(totals, new_values)
        )
    return keys, totals


def sum_by_key(
    df: DataFrame, mapper: Callable[[Batches], Iterable[Sums]], n_buckets: int
) -> DataFrame:
    """Return the ``total`` per ``key`` of the integer values that ``mapper`` emits from ``df``."""

    def compute_totals(batches: Batches) -> Batches:
        yield pa.record_batch(list(merge_sums(batches)), ["key", "total"])

    packets = map_texts(
        df, lambda batches: pack_sums(mapper(batches), n_buckets), PACKET_SCHEMA
    )
    return reduce_by_bucket(
        route_sums(packets, n_buckets), compute_totals, "key bigint, total bigint"
    )

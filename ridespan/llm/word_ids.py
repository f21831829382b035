"""Process texts as word ids, using models that may be too large for a single machine.

The most frequently used entries of a vocabulary or model are broadcast, up to a size limit. The
rest stay in an overflow table keyed by ``key``. Rows are then sharded, and a join fetches the
entries each shard needs. Only ids are shuffled, never texts, and results do not depend on the
broadcast limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from ridespan.llm.arrays import segment_ids
from ridespan.session import session_settings, staged_briefly

ID_DTYPE = np.dtype("<i4")

Blobs = pa.Array | pa.ChunkedArray


def low_disk_usage(spark: SparkSession) -> AbstractContextManager:
    """Return a context that compresses staged tables with zstd and cleans up used shuffle files."""
    settings = {
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return session_settings(spark, settings)


def check_vocabulary_size(n_ids: int) -> None:
    """Raise ``ValueError`` if the vocabulary would overflow 32-bit ids."""
    if n_ids > np.iinfo(ID_DTYPE).max:
        raise ValueError(f"{n_ids} words are too many for 32-bit ids; raise min_count")


def to_blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize each slice ``values[bounds[i]:bounds[i + 1]]`` as one binary value."""
    values = np.ascontiguousarray(values)
    offsets = np.asarray(bounds, np.int64) * values[:1].nbytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.ravel().view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_blobs(
    blobs: Blobs, dtype: np.dtype = ID_DTYPE
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of :func:`to_blobs` into its values and bounds."""
    ends = (
        np.cumsum(pc.binary_length(blobs).to_numpy(), dtype=np.int64) // dtype.itemsize
    )
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype), np.append(0, ends)


def id_schema(key_type: str) -> str:
    """Return the DDL schema of the columns from :func:`build_id_columns`."""
    return f"ids binary, strays array<struct<place bigint, key {key_type}>>"


def build_id_columns(
    ids: np.ndarray,
    bounds: np.ndarray,
    unmatched_indices: np.ndarray,
    keys: pa.Array | np.ndarray,
) -> list[pa.Array]:
    """Build each text's ids, plus the position and key of its words missing from the broadcast."""
    positions = (
        unmatched_indices
        - bounds[np.searchsorted(bounds, unmatched_indices, "right") - 1]
    )
    unmatched_words = pa.StructArray.from_arrays([positions, keys], ["place", "key"])
    unmatched_per_text = pa.ListArray.from_arrays(
        np.searchsorted(unmatched_indices, bounds), unmatched_words
    )
    return [to_blobs(ids.astype(ID_DTYPE), bounds), unmatched_per_text]


def _fill_overflow_ids(blobs: pa.Array, found: pa.Array) -> pa.Array:
    ids, bounds = from_blobs(blobs)
    ids, (positions, resolved_ids) = ids.copy(), found.flatten().flatten()
    text_indices = segment_ids(
        np.cumsum([0, *found.value_lengths().fill_null(0).to_numpy()])
    )
    ids[bounds[text_indices] + positions.to_numpy()] = resolved_ids.to_numpy()
    return to_blobs(ids, bounds)


@contextmanager
def staged_ids(
    encoded: DataFrame, other_words: DataFrame | None
) -> Iterator[DataFrame]:
    """Stage rows from :func:`build_id_columns` for the duration of a block, adding a ``row`` id.

    Words missing from the broadcast get their ``id`` from ``other_words`` if it has their ``key``.
    These words are rare, so the join has no hot keys.
    """
    with staged_briefly(
        encoded.withColumn("row", monotonically_increasing_id())
    ) as staged_df:
        if other_words is None:
            yield staged_df
            return
        matches = (
            staged_df.select("row", inline("strays"))
            .join(other_words, "key")
            .groupBy("row")
        )
        matches = matches.agg(collect_list(struct("place", "id")).alias("found"))
        ids = arrow_udf(_fill_overflow_ids, "binary")("ids", "found")
        resolved_df = (
            staged_df.join(matches, "row", "left").withColumn("ids", ids).drop("found")
        )
        with staged_briefly(resolved_df) as staged_resolved_df:
            yield staged_resolved_df


class OverflowTable(NamedTuple):
    """The entries of a model that are not broadcast."""

    table: DataFrame
    needed_by: Callable[[Blobs], np.ndarray]
    """Returns the distinct lookup keys that a batch of encoded texts may need."""


def apply_per_shard(
    df: DataFrame,
    shard_fn: Callable[[pa.Table, pa.Table | None], pa.Table],
    schema: str,
    overflow: OverflowTable | None,
) -> DataFrame:
    """Apply ``shard_fn`` to each ``shard`` and the overflow entries that its ``ids`` require."""
    shards = df.groupBy("shard")
    if overflow is None:
        return shards.applyInArrow(lambda shard: shard_fn(shard, None), schema)
    overflow_df, get_required_keys = overflow

    def build_key_requests(shard: pa.Table) -> pa.Table:
        keys = get_required_keys(shard["ids"])
        return pa.table({"asker": pa.repeat(shard["shard"][0], len(keys)), "key": keys})

    entries_df = shards.applyInArrow(
        build_key_requests, "asker bigint, key bigint"
    ).join(overflow_df, "key")
    cogrouped = (
        df.toDF(*df.columns).groupBy("shard").cogroup(entries_df.groupBy("asker"))
    )
    return cogrouped.applyInArrow(
        lambda shard, entries: shard_fn(shard, entries), schema
    )


def with_text_metric(
    df: DataFrame,
    name: str,
    metric_fn: Callable[[Blobs, pa.Table | None], np.ndarray],
    overflow: OverflowTable | None,
    n_shards: int,
) -> DataFrame:
    """Replace each text's ids with a numeric metric. Shuffles only if ``overflow`` is given."""

    def score_texts(ids: pa.Array) -> pa.Array:
        return pa.array(metric_fn(ids, None))

    def score_shard(shard: pa.Table, found: pa.Table) -> pa.Table:
        return pa.table({"row": shard["row"], name: metric_fn(shard["ids"], found)})

    if overflow is None:
        return df.withColumn(name, arrow_udf(score_texts, "double")("ids")).drop(
            "ids", "strays"
        )
    sharded_df = df.select(
        "row", "ids", pmod(xxhash64("row"), lit(n_shards)).alias("shard")
    )
    metrics_df = apply_per_shard(
        sharded_df, score_shard, f"row bigint, {name} double", overflow
    )
    return df.drop("ids", "strays").join(metrics_df, "row")

"""Write a corpus as compressed token ids sorted by document id, and read all or part of it back.

A folder holds the token files (see :mod:`ridespan.llm.seekable`) and a Parquet ``manifest``. Each
task attempt writes uniquely named files, and the manifest lists only those from the committed
attempt, so a lost executor cannot cause missing or duplicate documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    exists,
    lit,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)

from ridespan.llm.arrays import run_starts
from ridespan.llm.batches import Batches, iter_chunks, map_texts, share
from ridespan.llm.documents import text_or_empty, with_partition_offsets
from ridespan.llm.encoding import TextEncoder
from ridespan.llm.seekable import TokenFileReader, TokenFileWriter
from ridespan.session import get_parallelism, stage_to_parquet
from ridespan.sources.files import HadoopFolder, resolve_hadoop_path

TOKENS_PER_FILE = 2**24

_MANIFEST = "manifest"
_MAX_DOCS_PER_FILE = 2**18
_ENCODED_BYTES = 3 * 2**20
_BATCH_TOKENS = 2**20
_FILE_STAT_COLUMNS = ("n_docs", "n_tokens", "first_id", "last_id", "start", "_part")
_MANIFEST_SCHEMA = ", ".join(
    ["file string", *(f"{name} bigint" for name in _FILE_STAT_COLUMNS)]
)


def _resolve_folder_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified folder URI that PyArrow can open from any task."""
    file_system, hadoop_path = resolve_hadoop_path(spark, str(path))
    return (
        file_system.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://")
    )


def _write_partition(
    shared: Broadcast, uri: str, end_id: int, file_tokens: int, batches: Batches
) -> Batches:
    # Workers reuse a broadcast across tasks, which preserves the encoder's word cache.
    encoder = shared.value
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    end_token = encoder.pack([end_id])
    file_system, folder = FileSystem.from_uri(uri)
    documents = (
        (doc_id, token_ids + end_token)
        for chunk in iter_chunks(batches, _ENCODED_BYTES)
        for doc_id, token_ids in zip(
            chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
        )
    )
    for file_index, first_document in enumerate(documents):
        file_name = f"tokens-{partition_id:08d}-{file_index:06d}-{uuid.uuid4().hex}.zst"
        with file_system.open_output_stream(
            f"{folder}/{file_name}", None, 2**20
        ) as stream:
            writer = TokenFileWriter(stream, encoder.id_bytes)
            for document in chain([first_document], documents):
                writer.add(*document)
                if (
                    writer.n_tokens >= file_tokens
                    or len(writer.doc_ids) >= _MAX_DOCS_PER_FILE
                ):
                    break
            writer.finish()
        doc_ids = writer.doc_ids
        stats = [
            len(doc_ids),
            writer.n_tokens,
            doc_ids[0],
            doc_ids[-1],
            token_offset,
            partition_id,
        ]
        columns = [
            pa.array([file_name]),
            *(pa.array([stat], pa.int64()) for stat in stats),
        ]
        yield pa.record_batch(columns, ["file", *_FILE_STAT_COLUMNS])
        token_offset += writer.n_tokens


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    Returns the manifest: one row per ``file`` with ``n_docs``, ``n_tokens``, ``first_id``,
    ``last_id`` and ``start`` (its global token offset). A file is closed once it reaches
    ``file_tokens`` tokens. Raises ``FileExistsError`` if the folder already has a manifest. The
    folder must be accessible to PyArrow.

    A null or empty text produces only the end id, and long texts are not truncated. Rows are not
    deduplicated. Null ids sort last, and rows with the same id are ordered by text hash.
    """
    spark = docs.sparkSession
    if HadoopFolder(spark, path).has(_MANIFEST):
        raise FileExistsError(f"{path} already holds token files")
    encoder = share(
        spark, TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    file_system, hadoop_path = resolve_hadoop_path(spark, str(path))
    file_system.mkdirs(hadoop_path)

    texts_df = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8(text_or_empty()).cast("binary").alias("text"),
        xxhash64(text_or_empty()).alias("text_hash"),
        spark_partition_id().alias("origin"),
    )
    # The source partition id lets many identical rows span several range partitions, limiting skew.
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_fn = partial(
        _write_partition, encoder, _resolve_folder_uri(spark, path), end_id, file_tokens
    )
    files_df = stage_to_parquet(map_texts(sorted_df, write_fn, _MANIFEST_SCHEMA))
    manifest_df = with_partition_offsets(files_df, col("n_tokens"), "start")
    manifest_df.write.parquet(f"{path}/{_MANIFEST}")
    return spark.read.parquet(f"{path}/{_MANIFEST}")


def _read_file(
    reader: TokenFileReader, token_offset: int, id_filter: frozenset[int] | None
) -> Batches:
    doc_offsets = token_offset + np.cumsum(reader.n_tokens) - reader.n_tokens
    selected = np.flatnonzero(
        [id_filter is None or doc_id in id_filter for doc_id in reader.doc_ids]
    )
    doc_ids = pa.array(reader.doc_ids, pa.int64())
    batch_numbers = np.cumsum(reader.n_tokens[selected]) // _BATCH_TOKENS
    for indices in np.split(selected, run_starts(batch_numbers))[1:]:
        token_ids = [reader.read(index).astype("<u4").tobytes() for index in indices]
        columns = [
            doc_ids.take(indices),
            doc_offsets[indices],
            reader.n_tokens[indices],
            token_ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Token ids are little-endian unsigned 32-bit integers. If ``doc_ids`` is given, files are pruned
    by id range and only the frames holding those documents are decompressed. The checksum of every
    frame read is verified.
    """
    files_df = spark.read.parquet(f"{path}/{_MANIFEST}")
    uri = _resolve_folder_uri(spark, path)
    id_filter = None if doc_ids is None else frozenset(doc_ids)
    if id_filter is not None:
        requested_ids = lit(sorted(id_filter)).cast("array<bigint>")
        last_id = coalesce("last_id", lit(2**63 - 1))
        files_df = files_df.filter(
            exists(requested_ids, lambda x: x.between(files_df.first_id, last_id))
        )

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        file_system, folder = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{folder}/{entry['file']}") as stream:
                yield from _read_file(
                    TokenFileReader(stream), entry["start"], id_filter
                )

    repartitioned_df = files_df.select("file", "start").repartition(
        get_parallelism(spark), "file"
    )
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )

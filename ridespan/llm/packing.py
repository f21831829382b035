"""Pack documents into training sequences with harmonic bin packing (Lee and Lee, 1985).

A piece longer than ``1 / (k + 1)`` of a sequence and no longer than ``1 / k`` is in size class
``k``, and a sequence holds exactly ``k`` pieces of that class. Pieces in the last class, the
shortest, are packed next-fit. Each task therefore packs its own documents with one open sequence
per class, without shuffling any text. Only the sequences left open are shuffled and repacked.

A piece far below the upper bound of its size class wastes the difference as padding. Such documents
are split into pieces close to their class bounds, but only when the padding saved exceeds the
configured cost of a split.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    expr,
    inline,
    lit,
    make_valid_utf8,
    rpad,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ridespan.llm.batches import Batches, iter_chunks, map_texts, share
from ridespan.llm.documents import text_or_empty, with_partition_offsets
from ridespan.llm.encoding import TextEncoder
from ridespan.session import stage_to_parquet

ID_BYTES = 4

_ENCODED_BYTES = 3 * 2**20
_BATCH_TOKENS = 2**20
# Maximum total token capacity of the open sequences in one repack group.
_REFILL_TOKENS = 2**23
# Repack groups are numbered after all input partitions so that their sequences sort last.
_FIRST_REPACK_PARTITION = 2**31
_PLACEMENT_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "_part": pa.int64(),
        "sequence_id": pa.int64(),
        "is_open": pa.bool_(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PLACEMENT_FIELDS, pa.int64()))),
    }
)


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence length and for splitting documents to reduce padding."""

    capacity: int = 2048
    n_classes: int = 16
    cut_cost: float = 24
    """Padding tokens a split must save; ``math.inf`` splits only documents over the capacity."""
    min_piece: int = 32
    """Minimum length of a piece produced by splitting to reduce padding."""

    def __post_init__(self) -> None:
        if min(self.capacity, self.n_classes, self.min_piece) < 1 or self.cut_cost < 0:
            raise ValueError(f"Packing settings out of range: {self}")

    def class_of(self, length: int) -> int:
        """Return the size class: how many such pieces fit in a sequence, up to ``n_classes``."""
        return min(self.capacity // length, self.n_classes)

    def first_pieces(self) -> list[int]:
        """Return the first piece's length in the cheapest split of each length up to capacity."""
        upper_bounds = [
            self.capacity // size_class for size_class in range(2, self.n_classes + 1)
        ]
        costs, first_lengths = [0.0], [0]
        for length in range(1, self.capacity + 1):
            options = {length: self._padding(length)}
            for bound in upper_bounds:
                if min(bound, length - bound) >= self.min_piece:
                    options[bound] = (
                        self._padding(bound) + self.cut_cost + costs[length - bound]
                    )
            first_lengths.append(min(options, key=options.get))
            costs.append(options[first_lengths[-1]])
        return first_lengths

    def _padding(self, length: int) -> float:
        """Estimate the padding per piece. The last class wastes about half a piece per sequence."""
        size_class = self.class_of(length)
        if size_class < self.n_classes:
            return self.capacity / size_class - length
        return length / 2 * length / self.capacity


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


_Sequence = tuple[bool, list[_Piece]]
"""An ``(is_open, pieces)`` pair. A sequence is open while it has room for its size class."""


def _split_document(
    doc_id: int | None, ids: bytes, first_lengths: list[int]
) -> Iterator[_Piece]:
    start, n_tokens = 0, len(ids) // ID_BYTES
    while start < n_tokens:
        stop = start + first_lengths[min(n_tokens - start, len(first_lengths) - 1)]
        yield _Piece(
            doc_id,
            start,
            stop - start,
            n_tokens,
            ids[start * ID_BYTES : stop * ID_BYTES],
        )
        start = stop


def _pack_by_size_class(
    pieces: Iterable[_Piece], settings: PackingSettings
) -> Iterator[_Sequence]:
    """Yield each sequence as soon as it is full, then any that are still open."""
    open_sequences = defaultdict(list)
    remaining_capacity = settings.capacity
    for piece in pieces:
        size_class = settings.class_of(piece.length)
        if size_class == settings.n_classes:
            if piece.length > remaining_capacity:
                yield False, open_sequences.pop(size_class)
                remaining_capacity = settings.capacity
            remaining_capacity -= piece.length
        open_sequences[size_class].append(piece)
        if len(open_sequences[size_class]) == size_class < settings.n_classes:
            yield False, open_sequences.pop(size_class)
    yield from ((True, sequence) for sequence in open_sequences.values())


def _merge_open_sequences(
    sequences: Iterable[_Sequence], capacity: int
) -> Iterator[_Sequence]:
    """Merge the remaining open sequences across size classes using first-fit decreasing."""
    remaining, merged = [], []
    for is_open, pieces in sequences:
        if is_open:
            remaining += pieces
        else:
            yield False, pieces
    for piece in sorted(remaining, key=lambda piece: -piece.length):
        for sequence in merged:
            if piece.length + sum(other.length for other in sequence) <= capacity:
                sequence.append(piece)
                break
        else:
            merged.append([piece])
    yield from ((False, sequence) for sequence in merged)


def _as_batches(
    sequences: Iterable[_Sequence], partition_id: int, capacity: int
) -> Batches:
    def build_row(sequence_id: int, is_open: bool, pieces: list[_Piece]) -> dict:
        *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
        placements = [(*piece[:-1], offset) for piece, offset in zip(pieces, offsets)]
        ids = b"".join(piece.ids for piece in pieces)
        return dict(
            zip(
                _SEQUENCE_SCHEMA.names,
                (partition_id, sequence_id, is_open, n_tokens, ids, placements),
            )
        )

    rows = (
        build_row(sequence_id, *sequence)
        for sequence_id, sequence in enumerate(sequences)
    )
    while batch := list(islice(rows, max(1, _BATCH_TOKENS // capacity))):
        yield pa.RecordBatch.from_pylist(batch, _SEQUENCE_SCHEMA)


def _pack_partition(
    shared: Broadcast, end_id: int, settings: PackingSettings, batches: Batches
) -> Batches:
    encoder, first_lengths = shared.value
    end_bytes = encoder.pack([end_id])

    def iter_pieces() -> Iterator[_Piece]:
        for chunk in iter_chunks(batches, _ENCODED_BYTES):
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
            ):
                ids_u32 = np.frombuffer(
                    ids + end_bytes, f"<u{encoder.id_bytes}"
                ).astype(f"<u{ID_BYTES}")
                yield from _split_document(doc_id, ids_u32.tobytes(), first_lengths)

    sequences = _pack_by_size_class(iter_pieces(), settings)
    return _as_batches(sequences, TaskContext.get().partitionId(), settings.capacity)


def _repack_open_sequences(
    open_sequences: DataFrame, settings: PackingSettings
) -> DataFrame:
    """Repack the open sequences of many tasks together so that small partitions add no padding."""
    tasks_per_group = max(1, _REFILL_TOKENS // (settings.capacity * settings.n_classes))

    def repack_group(table: pa.Table) -> pa.Table:
        sorted_rows = table.sort_by(
            [("_part", "ascending"), ("sequence_id", "ascending")]
        ).to_pylist()
        pieces = (
            _Piece(
                doc_id,
                start,
                length,
                doc_tokens,
                row["ids"][offset * ID_BYTES :][: length * ID_BYTES],
            )
            for row in sorted_rows
            for doc_id, start, length, doc_tokens, offset in map(
                dict.values, row["pieces"]
            )
        )
        sequences = _merge_open_sequences(
            _pack_by_size_class(pieces, settings), settings.capacity
        )
        partition_id = (
            _FIRST_REPACK_PARTITION + sorted_rows[0]["_part"] // tasks_per_group
        )
        return pa.Table.from_batches(
            _as_batches(sequences, partition_id, settings.capacity)
        )

    groups = open_sequences.withColumn(
        "group", expr(f"_part div {tasks_per_group}")
    ).groupBy("group")
    return groups.applyInArrow(repack_group, open_sequences.schema)


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    pad_id: int = 0,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack every token into exactly one sequence.

    Returns one row per sequence: ``sequence_id`` (consecutive from 0), ``n_tokens``, ``ids`` as
    little-endian 32-bit integers, and ``pieces`` (see :func:`explode_pieces`). The IDs are padded
    to the capacity with ``pad_id``, unless the token count is a power of two.

    Null or empty text produces only the end token, and long text spans as many sequences as needed.
    Every row is packed, including duplicates and rows with a null ``doc_id``. Pieces of equal
    length are packed in row order, so partitioning affects which pieces share a sequence but never
    where documents are split. Other columns are ignored, and empty input produces no sequences.
    """
    encoder = TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    shared = share(docs.sparkSession, (encoder, settings.first_pieces()))
    text = make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), text)
    pack = partial(_pack_partition, shared, end_id, settings)
    packed = stage_to_parquet(
        map_texts(texts, pack, from_arrow_schema(_SEQUENCE_SCHEMA))
    )
    repacked = stage_to_parquet(
        _repack_open_sequences(packed.where("is_open"), settings)
    )
    sequences = packed.where("NOT is_open").union(repacked)

    padded = rpad(
        "ids", settings.capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    ids = when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded).alias("ids")
    indexed = with_partition_offsets(sequences, lit(1), "sequence_id")
    return indexed.select("sequence_id", "n_tokens", ids, "pieces")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with that piece's token ``ids``.

    A piece covers ``length`` of the ``doc_tokens`` tokens in document ``doc_id``, beginning at
    index ``start``, and is stored at ``offset`` in sequence ``sequence_id``.
    """
    piece_ids = expr(f"substr(ids, offset * {ID_BYTES} + 1, length * {ID_BYTES})")
    return sequences.select("sequence_id", inline("pieces"), "ids").withColumn(
        "ids", piece_ids
    )

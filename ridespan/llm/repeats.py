"""Exact substring deduplication using longest-previous-factor arrays.

A suffix array over the whole corpus would not fit on one machine, but suffixes that share a full
window also share that window's key (see :mod:`ridespan.llm.anchors`). Suffixes are therefore
partitioned by key, with one suffix array per bucket, which finds exactly the same repeats.

1. Shuffle only the keys, to find candidate pieces whose key occurs more than once.
2. Shuffle only the candidates' bytes. Among a bucket's distinct pieces, the previous and next
   smaller positions in suffix order give each suffix its longest earlier match.
3. Join the windows with a long enough match back to their documents and remove them.

Before both shuffles, each task deduplicates its own pieces and emits the duplicates as resolved
ranges, so even a passage found in a third of all documents costs only one record per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, pmod, struct, xxhash64

from ridespan.llm import packets
from ridespan.llm.anchors import WindowRuns, split_window_runs
from ridespan.llm.arrays import expand_ranges, coalesce_arrays, merge_ranges, run_starts
from ridespan.llm.batches import Batches, annotate, iter_chunks, map_texts, share
from ridespan.llm.documents import Carried, KeepColumns, text_bytes, total_text_bytes
from ridespan.llm.suffix_array import longest_previous_factors
from ridespan.llm.words import remove_spans
from ridespan.session import stage_to_parquet

HOT_ANCHOR_THRESHOLD = 2048

_MAX_HOT_ANCHORS = 2**22
_HOT_ANCHOR_SAMPLE_HITS = 32
_BUFFER_KEYS = 2**19
_BUFFER_PIECES = 2**16
_WINDOWS_PER_BUCKET = 2**17
# Combines a row index and a byte offset into one sortable int64.
_ROW_STRIDE = 2**32

_KEY_RECORD_DTYPE = np.dtype(
    [
        ("tag", "<u4"),
        ("doc", "<i8"),
        ("start", "<i4"),
        ("n_windows", "<i4"),
        ("settled", "?"),
    ]
)
_RANGE_SCHEMA = "doc bigint, start bigint, n_windows bigint"
_RANGE_COLUMNS = ["doc_id", "doc", "start", "n_windows"]
_RESULT_TYPES = {
    "n_bytes": "bigint",
    "n_removed": "bigint",
    "spans": "array<struct<start: bigint, end: bigint>>",
    "kept_bytes": "binary",
}


def _estimate_hot_anchors(texts: DataFrame, length: int, threshold: int) -> np.ndarray:
    """Estimate which anchors are too frequent for one bucket. Affects skew only, never results."""

    def emit_anchors(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            for pieces in split_window_runs(
                chunk["text"].to_pylist(), length, np.zeros(0, np.int64)
            ):
                yield pa.record_batch({"key": pieces.key})

    min_hits = min(_HOT_ANCHOR_SAMPLE_HITS, threshold)
    sampled = map_texts(
        texts.sample(min_hits / threshold, seed=0), emit_anchors, "key bigint"
    )
    hot_anchors = sampled.groupBy("key").count().filter(col("count") >= min_hits)
    keys = hot_anchors.orderBy(desc("count")).limit(_MAX_HOT_ANCHORS).toArrow()["key"]
    return np.sort(keys.to_numpy())


def _merge_adjacent_ranges(
    docs: np.ndarray, starts: np.ndarray, n_windows: np.ndarray
) -> list[np.ndarray]:
    """Merge adjacent ranges per document, returning each one's document row, start and length."""
    _, first_rows, doc_indices = np.unique(docs, return_index=True, return_inverse=True)
    starts, stops = merge_ranges(
        doc_indices * _ROW_STRIDE + starts,
        doc_indices * _ROW_STRIDE + starts + n_windows,
    )
    return [first_rows[starts // _ROW_STRIDE], starts % _ROW_STRIDE, stops - starts]


def _emit_keys(
    length: int, crowded: Broadcast, n_buckets: int, batches: Batches
) -> Batches:
    def iter_window_runs() -> Iterator[WindowRuns]:
        for chunk in iter_chunks(batches):
            docs = chunk["doc"].to_numpy()
            for pieces in split_window_runs(
                chunk["text"].to_pylist(), length, crowded.value
            ):
                yield pieces._replace(row=docs[pieces.row])

    for keys, docs, starts, sizes in coalesce_arrays(iter_window_runs(), _BUFFER_KEYS):
        keys, first_rows, inverse, counts = np.unique(keys, True, True, True)
        is_duplicate = counts[inverse] > 1
        rows, resolved_starts, resolved_sizes = _merge_adjacent_ranges(
            docs[is_duplicate], starts[is_duplicate], sizes[is_duplicate]
        )
        resolved_docs = docs[is_duplicate][rows]
        shuffle_keys = np.append(keys, resolved_docs + resolved_starts)
        # A short tag represents the key within a bucket; a collision only adds a false candidate.
        columns = [
            shuffle_keys.astype(np.uint32),
            np.append(docs[first_rows], resolved_docs),
            np.append(starts[first_rows], resolved_starts),
            np.append(sizes[first_rows], resolved_sizes),
            np.arange(len(shuffle_keys)) >= len(keys),
        ]
        yield packets.pack(shuffle_keys, columns, _KEY_RECORD_DTYPE, n_buckets)


def _find_candidates(batches: Batches) -> Batches:
    """Yield the ranges in a bucket whose key occurs more than once."""
    records = packets.unpack(batches, _KEY_RECORD_DTYPE)
    tags, docs, starts, sizes, is_resolved = map(np.concatenate, zip(*records))
    _, inverse, counts = np.unique(tags, return_inverse=True, return_counts=True)
    is_candidate = is_resolved | (counts[inverse] > 1)
    columns = [
        column[is_candidate].astype(np.int64) for column in (docs, starts, sizes)
    ]
    yield pa.record_batch(columns, _RANGE_COLUMNS[1:])


def _extract_candidate_pieces(
    chunk: pa.RecordBatch, length: int, crowded: np.ndarray
) -> Batches:
    """Yield the pieces that overlap a document's candidate ``ranges``, with their ``bytes``."""
    ranges = chunk["ranges"].flatten()
    parent_rows = pc.list_parent_indices(chunk["ranges"]).to_numpy()
    range_starts = parent_rows * _ROW_STRIDE + ranges.field("start").to_numpy()
    range_starts, range_stops = merge_ranges(
        range_starts, range_starts + ranges.field("n_windows").to_numpy()
    )
    texts = chunk["text"].to_pylist()
    for keys, rows, starts, sizes in coalesce_arrays(
        split_window_runs(texts, length, crowded), _BUFFER_PIECES
    ):
        positions = rows * _ROW_STRIDE + starts
        overlaps = np.searchsorted(range_stops, positions, "right") < np.searchsorted(
            range_starts, positions + sizes
        )
        keys = keys[overlaps]
        rows = rows[overlaps]
        starts = starts[overlaps]
        sizes = sizes[overlaps]
        extents = zip(
            rows.tolist(), starts.tolist(), (starts + sizes + length - 1).tolist()
        )
        contents = pa.array(
            [texts[row][start:end] for row, start, end in extents], pa.binary()
        )
        columns = [chunk["doc_id"].take(rows), chunk["doc"].take(rows), starts, sizes]
        yield pa.record_batch(
            [*columns, keys, contents], [*_RANGE_COLUMNS, "key", "bytes"]
        )


def _build_range_table(
    doc_rows: pa.Table, starts: np.ndarray, n_windows: np.ndarray
) -> pa.Table:
    rows, starts, n_windows = _merge_adjacent_ranges(
        doc_rows["doc"].to_numpy(), starts, n_windows
    )
    return pa.table(
        [*doc_rows.select(_RANGE_COLUMNS[:2]).take(rows).columns, starts, n_windows],
        _RANGE_COLUMNS,
    )


def _sort_by_corpus_order(pieces: pa.Table) -> pa.Table:
    return pieces.sort_by([(name, "ascending") for name in _RANGE_COLUMNS[:3]])


def _deduplicate_pieces(pieces: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Deduplicate pieces by their bytes, returning first occurrences and the duplicates' ranges."""
    pieces = _sort_by_corpus_order(pieces)
    content_ids = (
        pieces["bytes"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    first_rows = np.unique(content_ids, return_index=True)[1]
    docs, starts, sizes = (pieces[name].to_numpy() for name in _RANGE_COLUMNS[1:])
    is_duplicate = (docs != docs[first_rows][content_ids]) | (
        starts != starts[first_rows][content_ids]
    )
    return pieces.take(first_rows), _build_range_table(
        pieces.filter(is_duplicate), starts[is_duplicate], sizes[is_duplicate]
    )


def _buffer_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _BUFFER_PIECES:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _emit_pieces(length: int, crowded: Broadcast, batches: Batches) -> Batches:
    """Yield candidate pieces, plus resolved ranges as rows with null bytes and an arbitrary key."""
    candidates = (
        pieces
        for chunk in iter_chunks(batches)
        for pieces in _extract_candidate_pieces(chunk, length, crowded.value)
    )
    for pieces in _buffer_batches(candidates):
        distinct, resolved = _deduplicate_pieces(pieces)
        resolved = resolved.append_column(
            "key", pc.add(resolved["doc"], resolved["start"])
        )
        yield from pa.concat_tables(
            [distinct, resolved], promote_options="default"
        ).to_batches()


def _find_duplicate_windows(pieces: pa.Table, length: int) -> pa.Table:
    """Return the ranges of windows whose longest previous factor is at least ``length`` bytes."""
    pieces = _sort_by_corpus_order(pieces)
    docs, starts, sizes = (pieces[name].to_numpy() for name in _RANGE_COLUMNS[1:])
    doc_ranks = np.searchsorted(run_starts(docs), np.arange(len(docs)), "right")
    # Duplicate rows produce the same position twice; deduplicate so a window cannot match itself.
    positions, windows = np.unique(
        expand_ranges(doc_ranks * _ROW_STRIDE + starts, sizes), return_index=True
    )
    piece_indices = np.repeat(np.arange(len(sizes)), sizes)[windows]
    suffix_lengths = (starts + sizes + length - 1)[
        piece_indices
    ] - positions % _ROW_STRIDE
    text = np.frombuffer(b"".join(pieces["bytes"].to_numpy()), np.uint8)
    ends = np.cumsum(sizes + length - 1)[piece_indices]
    is_duplicate = (
        longest_previous_factors(text, ends - suffix_lengths, suffix_lengths) >= length
    )
    return _build_range_table(
        pieces.select(_RANGE_COLUMNS[:2]).take(piece_indices[is_duplicate]),
        positions[is_duplicate] % _ROW_STRIDE,
        1,
    )


def _find_repeats(length: int, batches: Batches) -> Batches:
    """Yield the ranges of a bucket's windows that also occur earlier in the corpus."""
    accumulated = []
    for incoming in _buffer_batches(batches):
        has_bytes = incoming["bytes"].is_valid()
        yield from incoming.filter(pc.invert(has_bytes)).select(
            _RANGE_COLUMNS
        ).to_batches()
        distinct, resolved = _deduplicate_pieces(
            pa.concat_tables([*accumulated, incoming.filter(has_bytes)])
        )
        accumulated = [distinct]
        yield from resolved.to_batches()
    for pieces in accumulated:
        yield from _find_duplicate_windows(pieces, length).to_batches()


def _remove_ranges(length: int, chunk: pa.RecordBatch) -> list[tuple]:
    ranges = chunk["ranges"].flatten()
    range_starts = ranges.field("start").to_numpy()
    range_stops = range_starts + ranges.field("n_windows").to_numpy() + length - 1
    bounds = np.cumsum([0, *chunk["ranges"].value_lengths().fill_null(0).to_pylist()])
    results = []
    for text, doc_slice in zip(
        chunk["text"].to_pylist(), map(slice, bounds, bounds[1:])
    ):
        starts, ends = (
            merge_ranges(range_starts[doc_slice], range_stops[doc_slice])
            if doc_slice.stop > doc_slice.start
            else ((), ())
        )
        kept_bytes = remove_spans(text, starts, ends)
        results.append(
            (
                len(text),
                len(text) - len(kept_bytes),
                list(zip(starts, ends)),
                kept_bytes,
            )
        )
    return list(zip(*results))


def _remove_spans_utf8_safe(chunk: pa.RecordBatch) -> list[list[str]]:
    """Remove the ``spans`` from each text, along with any UTF-8 characters they partially cover."""

    def strip_spans(text: bytes, spans: list[dict[str, int]]) -> str:
        starts, ends = ([span[field] for span in spans] for field in ("start", "end"))
        parts = (
            text[start:stop] for start, stop in zip([0, *ends], [*starts, len(text)])
        )
        return "".join(part.decode(errors="ignore") for part in parts)

    return [
        list(map(strip_spans, chunk["text"].to_pylist(), chunk["spans"].to_pylist()))
    ]


def _collect_ranges_by_document(ranges: DataFrame) -> DataFrame:
    fields = [name for name in ranges.columns if name != "doc"]
    return ranges.groupBy("doc").agg(collect_set(struct(*fields)).alias("ranges"))


def remove_repeats(
    docs: DataFrame,
    length: int = 100,
    keep: KeepColumns = None,
    hot_anchor_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier.

    Earlier means in a document with a smaller ID, or at a smaller offset in the same document.
    Substrings may overlap, never cross document boundaries, and are matched against the original
    input. Adds ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed byte ranges) and
    ``kept_bytes``, which may be invalid UTF-8 because a span can split a character.
    ``hot_anchor_threshold`` affects only how the work is partitioned.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Null IDs sort
    last. Rows with the same ID and text count as one document and get the same result; different
    texts with the same ID are ordered by hash. Texts are searched in full, regardless of length.
    """
    if length < 1:
        raise ValueError("length must be positive")
    passthrough = Carried(docs, keep)
    keyed = passthrough.docs.withColumn("doc", xxhash64("doc_id", text_bytes()))
    text = text_bytes().alias("text")
    doc_id = col("doc_id").cast("long")
    hot_anchors = share(
        docs.sparkSession,
        _estimate_hot_anchors(keyed.select(text), length, hot_anchor_threshold),
    )

    n_buckets = packets.bucket_count(
        total_text_bytes(keyed) * 3 // length, _BUFFER_KEYS
    )
    emit_keys = partial(_emit_keys, length, hot_anchors, n_buckets)
    keys = map_texts(keyed.select("doc", text), emit_keys, packets.PACKET_SCHEMA)
    keys = packets.route_packets(keys, _KEY_RECORD_DTYPE, n_buckets)
    candidates = stage_to_parquet(
        packets.reduce_by_bucket(keys, _find_candidates, _RANGE_SCHEMA)
    )

    n_windows = candidates.agg(F.sum("n_windows")).first()[0] or 0
    bucket = pmod(xxhash64("key"), packets.bucket_count(n_windows, _WINDOWS_PER_BUCKET))
    doc_range_schema = f"doc_id bigint, {_RANGE_SCHEMA}"
    candidate_docs = keyed.join(_collect_ranges_by_document(candidates), "doc").select(
        doc_id, "doc", text, "ranges"
    )
    emit_pieces = partial(_emit_pieces, length, hot_anchors)
    pieces = map_texts(
        candidate_docs, emit_pieces, f"{doc_range_schema}, key bigint, bytes binary"
    )
    pieces = pieces.select(*_RANGE_COLUMNS, "bytes", bucket.alias("bucket"))
    repeats = packets.reduce_by_bucket(
        pieces, partial(_find_repeats, length), doc_range_schema
    )

    joined = keyed.join(_collect_ranges_by_document(repeats), "doc", "left")
    doc_ranges = F.filter("ranges", lambda repeat: repeat["doc_id"].eqNullSafe(doc_id))
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items()
    )
    deduplicated = annotate(
        joined,
        schema,
        partial(_remove_ranges, length),
        passthrough.columns,
        ranges=doc_ranges,
    )
    return passthrough.result(deduplicated, list(_RESULT_TYPES))


def remove_repeats_from_text(docs: DataFrame, length: int = 100) -> DataFrame:
    """Rewrite each text using :func:`remove_repeats`, and update ``n_chars`` if present.

    Partially removed characters are dropped entirely, so texts remain valid UTF-8. Documents left
    empty are dropped. Documents without repeats, including null and empty ones, are unchanged.
    """
    passthrough = Carried(docs)
    repeats = remove_repeats(passthrough.docs, length)
    columns = [*passthrough.columns, "n_removed"]
    deduplicated = annotate(
        repeats,
        "remainder string",
        _remove_spans_utf8_safe,
        columns,
        spans=col("spans"),
    )
    is_modified = col("n_removed") > 0
    remainder = col("remainder")
    return passthrough.rewritten(
        deduplicated.filter(~is_modified | (remainder != "")), is_modified, remainder
    )

"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Two fingerprints within Hamming distance ``d`` differ by at most ``d // m`` bits in at least one of
their ``m`` segments (Norouzi, Punjani and Fleet, 2012). Each distinct fingerprint is indexed by its
segments and probes a small Hamming ball around each. Candidates are verified on the full distance.

Oversized hash table cells, and the probes that target them, are split on additional bits. This
caps the cell size and bounds the work per probe without missing any pairs. Small cells probed from
an oversized cell are salted to spread those probes across tasks and avoid skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    least,
    lit,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
)

from ridespan.llm.batches import annotate
from ridespan.llm.components import connected_components
from ridespan.llm.documents import Carried, KeepColumns
from ridespan.operators.columns import union_by_name
from ridespan.operators.joins import join_lookup, join_salted, table_bytes
from ridespan.session import get_parallelism, stage_to_parquet

HASH_SEED = 42
MAX_CELL_SIZE = 1024

_CELL_KEYS = ["mask", "bits"]
_CHUNK_SIZE = 2**16


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _CHUNK_SIZE):
        bits = np.unpackbits(hashes[start : start + _CHUNK_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "little", signed=True
    )


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 3, keep: KeepColumns = None
) -> DataFrame:
    """Add ``simhash``, a long whose bits are those set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Text shorter than a shingle is
    treated as one shingle. Text that is null or has no words gets fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> list[list[int]]:
        return [
            [
                _compute_fingerprint(text, shingle_words)
                for text in batch["text"].to_pylist()
            ]
        ]

    return annotate(docs, "simhash bigint", fingerprint_batch, keep)


def _build_mask(positions: Sequence[int]) -> int:
    """Return a signed 64-bit mask with the given bit positions set."""
    return sum(-(2**63) if position == 63 else 2**position for position in positions)


def _get_bit_positions(mask: int) -> list[int]:
    return [position for position in range(64) if mask >> position & 1]


def _split_mask(mask: int, n_parts: int) -> list[int]:
    return [
        _build_mask(part.tolist())
        for part in np.array_split(_get_bit_positions(mask), n_parts)
    ]


def _long_array_literal(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def _explode_hamming_ball(segments: Sequence[int], radius: int) -> Column:
    """Generate one row per ``segment`` and ``flip`` mask of up to ``radius`` of its bits."""
    ball = [
        (segment, _build_mask(flipped))
        for segment in segments
        for distance in range(radius + 1)
        for flipped in combinations(_get_bit_positions(segment), distance)
    ]
    return inline(arrays_zip(*map(_long_array_literal, zip(*ball)))).alias(
        "segment", "flip"
    )


def _get_neighbour_cells(fingerprints: DataFrame, ball: Column) -> DataFrame:
    """Return the cells in the Hamming ball around each segment of each fingerprint.

    Cells with a higher key than the segment's own are dropped, so each pair of neighbouring cells
    is compared only once.
    """
    exploded = fingerprints.select("simhash", ball).withColumnRenamed("segment", "mask")
    segment_bits = col("simhash").bitwiseAND(col("mask"))
    cells = exploded.withColumn("bits", segment_bits.bitwiseXOR(col("flip")))
    return cells.filter(col("bits") <= segment_bits).drop("flip")


def _find_hot_cells(
    table: DataFrame, ball: Column, max_distance: int, max_size: int
) -> DataFrame:
    """Return the cells probed from oversized cells, with their salt count ``n_salts``.

    ``is_crowded`` flags the cells that are themselves oversized.
    """
    can_split = 64 - bit_count("mask") > max_distance
    oversized = (
        table.groupBy(*_CELL_KEYS).count().filter((col("count") > max_size) & can_split)
    )
    probes = oversized.select("*", ball).filter(
        "(mask & segment) = segment AND (bits ^ flip) <= bits"
    )
    n_salts = least(
        ceil(F.sum("count") / max_size), lit(get_parallelism(table.sparkSession))
    )
    by_cell = probes.groupBy("mask", expr("bits ^ flip").alias("bits"))
    return by_cell.agg(
        bool_or(col("flip") == 0).alias("is_crowded"), n_salts.alias("n_salts")
    )


def _split_cells(entries: DataFrame, blocks: dict[int, list[int]]) -> DataFrame:
    """Explode each entry into one subcell per block of the bits outside its current mask."""
    block_map = map_from_arrays(
        _long_array_literal(list(blocks)),
        array(*map(_long_array_literal, blocks.values())),
    )
    exploded = entries.withColumn("block", explode(block_map[col("mask")]))
    return exploded.selectExpr(
        "simhash", "mask | block AS mask", "bits | (simhash & block) AS bits"
    )


def _fetched(probes: DataFrame, table: DataFrame, n_salts: Column) -> DataFrame:
    """Join each probe to its cell's fingerprints (``filed``), salting the key ``n_salts`` ways."""
    cells = table.groupBy(*_CELL_KEYS).agg(
        collect_list("simhash").alias("filed"), F.max(n_salts).alias("copies")
    )
    replicas = cells.selectExpr(
        *_CELL_KEYS, "filed", "explode(sequence(0L, copies - 1)) AS salt"
    )
    salted_probes = probes.withColumn("salt", pmod(xxhash64("simhash"), n_salts))
    # Force a sort-merge join: Spark estimates the probes' size from the unexploded fingerprints
    # and would otherwise broadcast them all.
    return salted_probes.join(replicas.hint("merge"), [*_CELL_KEYS, "salt"])


def _verify_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    def is_near(other: Column) -> Column:
        return bit_count(other.bitwiseXOR(col("simhash"))).between(1, max_distance)

    return candidates.select(
        "simhash", explode(F.filter("filed", is_near)).alias("other")
    )


def _iter_pairs_by_level(
    fingerprints: DataFrame, max_distance: int, n_segments: int, max_cell_size: int
) -> Iterator[DataFrame]:
    masks = _split_mask(-1, n_segments)
    ball = _explode_hamming_ball(masks, max_distance // n_segments)
    table = _get_neighbour_cells(fingerprints, _explode_hamming_ball(masks, 0))
    probes = _get_neighbour_cells(fingerprints, ball)
    is_oversized = col("is_crowded").eqNullSafe(True)
    n_salts = coalesce("n_salts", lit(1))
    while True:
        hot_cells = stage_to_parquet(
            _find_hot_cells(table, ball, max_distance, max_cell_size)
        )
        n_bytes = table_bytes(hot_cells)
        table = join_lookup(table, hot_cells, _CELL_KEYS, n_bytes=n_bytes)
        probes = join_lookup(probes, hot_cells, _CELL_KEYS, n_bytes=n_bytes)
        candidates = _fetched(
            probes.filter(~is_oversized), table.filter(~is_oversized), n_salts
        )
        yield _verify_candidates(candidates, max_distance)
        if not n_bytes:
            return
        # Pigeonhole principle: near-duplicates match exactly on one of max_distance + 1 blocks.
        blocks = {mask: _split_mask(~mask, max_distance + 1) for mask in masks}
        masks = sorted({mask | block for mask in blocks for block in blocks[mask]})
        oversized = table.filter(is_oversized), probes.filter(is_oversized)
        table, probes = (
            stage_to_parquet(_split_cells(side, blocks)) for side in oversized
        )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = 3,
    n_segments: int = 2,
    max_cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Return all (``simhash``, ``other``) pairs within Hamming distance ``max_distance``.

    Expects distinct ``simhash`` values. A pair may appear in either order and more than once.
    ``n_segments`` and ``max_cell_size`` affect only how the work is partitioned.
    """
    return union_by_name(
        _iter_pairs_by_level(fingerprints, max_distance, n_segments, max_cell_size)
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    keep: KeepColumns = None,
) -> DataFrame:
    """Add ``simhash`` and the cluster identifiers ``class_key`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is a cluster. ``class_key`` is the cluster's smallest fingerprint and
    ``component_id`` is its smallest ``doc_id``, which is null only if all its IDs are null. Null
    and empty texts get fingerprint 0 and are clustered normally. Long texts are not truncated.
    """
    passthrough = Carried(docs, keep)
    columns = list(dict.fromkeys([*passthrough.columns, "doc_id"]))
    rows = stage_to_parquet(with_fingerprints(passthrough.docs, shingle_words, columns))
    fingerprints = stage_to_parquet(
        rows.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        find_near_duplicate_pairs(fingerprints.select("simhash"), max_distance)
    )
    members = fingerprints.join(
        roots.withColumnRenamed("node", "simhash"), "simhash", "left"
    )
    members = stage_to_parquet(
        members.withColumn("class_key", coalesce("root", "simhash")).drop("root")
    )
    component_ids = members.groupBy("class_key").agg(
        F.min("first_id").alias("component_id")
    )
    # Both lookup tables have nearly one row per document, so avoid broadcasting via the driver.
    clusters = join_salted(members, component_ids, ["class_key"]).drop("first_id")
    return passthrough.result(
        join_salted(rows, clusters, ["simhash"]), clusters.columns
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per :func:`cluster_near_duplicates` cluster, with all its columns.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by a hash of the
    text, then arbitrarily.
    """
    passthrough = Carried(docs)
    keys = ["doc_id", "text_hash"]
    hashed_docs = passthrough.docs.withColumn("text_hash", xxhash64("text"))
    clusters = cluster_near_duplicates(hashed_docs, shingle_words, max_distance, keys)
    min_id_rows = clusters.filter(col("doc_id").eqNullSafe(col("component_id")))
    key_counts = min_id_rows.groupBy("class_key", *keys).count()
    representatives = stage_to_parquet(
        key_counts.groupBy("class_key").agg(F.min(struct(*keys, "count")).alias("row"))
    )
    representatives = representatives.select("row.*")
    deduped = join_lookup(
        hashed_docs, representatives, keys, "inner", table_bytes(representatives)
    )
    has_duplicates = col("count") > 1
    if not representatives.filter(has_duplicates).isEmpty():
        deduped = deduped.filter(~has_duplicates).unionByName(
            deduped.filter(has_duplicates).dropDuplicates(keys)
        )
    return passthrough.result(deduped, [])
